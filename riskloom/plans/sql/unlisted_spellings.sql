WITH written AS (
    SELECT 'category' AS field, lower(trim(category, $space)) AS spelling, source, arrival_no
    FROM raw_events
    WHERE spelling NOT IN (SELECT alias.spelling FROM category_aliases AS alias)
    UNION ALL
    SELECT 'country', lower(trim(country, $space)) AS spelling, source, arrival_no
    FROM raw_events
    WHERE spelling NOT IN (SELECT alias.spelling FROM country_aliases AS alias)
)
SELECT field, spelling, count(*) AS records, count(DISTINCT nullif(trim(source, $space), '')) AS sources,
       min(arrival_no) AS first_arrival_no
FROM written
WHERE spelling <> ''
GROUP BY field, spelling
