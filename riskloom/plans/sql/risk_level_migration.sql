WITH ratings AS (
    SELECT DISTINCT company_name, rated_on, dense_rank() OVER (ORDER BY rated_on) AS run,
           CASE WHEN upper(risk_level) IN ('LOW', 'MEDIUM', 'HIGH') THEN upper(risk_level) ELSE 'UNRATED' END AS level,
           CASE WHEN isfinite(rating) THEN rating END AS score
    FROM past_ratings
)
SELECT runs.rated_on, coalesce(earlier.level, 'ABSENT') AS from_level, coalesce(later.level, 'ABSENT') AS to_level,
       count(*) AS companies, avg(later.score - earlier.score) AS mean_change
FROM ratings AS earlier
FULL JOIN ratings AS later ON later.company_name = earlier.company_name AND later.run = earlier.run + 1
JOIN (SELECT DISTINCT run, rated_on FROM ratings WHERE run > 1) AS runs
    ON runs.run = coalesce(later.run, earlier.run + 1)
GROUP BY ALL
