WITH ratings AS (
    SELECT DISTINCT company_name, rated_on, upper(risk_level) AS level, rating
    FROM past_ratings
    WHERE level IN ('LOW', 'MEDIUM', 'HIGH')
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY company_name ORDER BY rated_on)
              - row_number() OVER (PARTITION BY company_name, level ORDER BY rated_on) AS island
    FROM ratings
)
SELECT company_name, min(rated_on) AS valid_from,
       lead(min(rated_on)) OVER (PARTITION BY company_name ORDER BY min(rated_on)) AS valid_to, level AS risk_level,
       valid_to IS NULL AS is_current, count(*) AS runs, max(rating) FILTER (isfinite(rating)) AS peak_rating
FROM islands
GROUP BY company_name, level, island
