WITH asked AS (
    SELECT DISTINCT request_id, coalesce(row_limit, 10) AS row_limit,
           lower(coalesce(country, '')) AS wanted_country, lower(coalesce(category, '')) AS wanted_category
    FROM read_requests
    WHERE endpoint = 'events'
), lists AS (
    SELECT *, row_number() OVER (PARTITION BY wanted_country, wanted_category ORDER BY arrival_no)::INTEGER AS place
    FROM (SELECT DISTINCT wanted_country, wanted_category FROM asked)
    JOIN deduplicate_events ON wanted_country IN ('', lower(country)) AND wanted_category IN ('', lower(category))
)
SELECT request_id, place, arrival_no, company_name, category, severity, published_at, country
FROM asked
JOIN lists USING (wanted_country, wanted_category)
WHERE place <= row_limit
