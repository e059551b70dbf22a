-- Single spaces, no trailing commas, and a capital at the start of every run of cased letters.
SELECT arrival_no,
       nullif(array_to_string([
           replace(upper(part[1]), 'ẞ', 'Ss') || lower(part[2:])
           FOR part IN regexp_extract_all(bare, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')
       ], ''), '') AS company_name
FROM (
    SELECT arrival_no,
           trim(rtrim(regexp_replace(trim(company_name, $space), '[' || $space || ']+', ' ', 'g'), ','), ' ') AS bare
    FROM raw_events
)
