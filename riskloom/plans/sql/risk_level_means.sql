WITH cells AS (
    SELECT rated_on, unnest(['LOW', 'MEDIUM', 'HIGH']) AS level, unnest([1, 2, 3]) AS level_order
    FROM (SELECT DISTINCT rated_on FROM past_ratings)
)
SELECT rated_on, level AS risk_level, level_order, count(rating) AS companies, coalesce(avg(rating), 0) AS avg_score
FROM cells
LEFT JOIN (SELECT DISTINCT *, upper(risk_level) AS level FROM past_ratings WHERE isfinite(rating))
    USING (rated_on, level)
GROUP BY rated_on, level, level_order
