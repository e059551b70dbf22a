WITH rated AS (
    SELECT DISTINCT rating.company_name, rated_on, upper(risk_level) AS level,
           EXISTS (
               SELECT 1 FROM typed_records
               WHERE company = rating.company_name AND severity >= 4 AND published_on - rated_on BETWEEN 1 AND 30
           ) AS was_hit
    FROM past_ratings AS rating
    WHERE upper(risk_level) IN ('LOW', 'MEDIUM', 'HIGH')
)
SELECT rated_on, level AS risk_level, count(*) AS companies, count(*) FILTER (was_hit) AS companies_hit,
       companies_hit / companies AS hit_rate
FROM rated
GROUP BY rated_on, level
