SELECT arrival_no,
       coalesce(alias.country, nullif(array_to_string([
           replace(upper(part[1]), 'ẞ', 'Ss') || part[2:]
           FOR part IN regexp_extract_all(folded, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')
       ], ''), '')) AS country
FROM (SELECT arrival_no, lower(trim(country, $space)) AS folded FROM raw_events)
LEFT JOIN country_aliases AS alias ON spelling = folded
