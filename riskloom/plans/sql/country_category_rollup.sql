SELECT grouping(place, kind, month)::INTEGER AS rollup_level, coalesce(place, '*') AS country,
       coalesce(kind, '*') AS category, coalesce(month, '*') AS published_month, count(*) AS event_count,
       count(DISTINCT company_name) AS companies, avg(cents) / 100 AS mean_event_score,
       max(cents) / 100 AS max_event_score
FROM (
    SELECT coalesce(country, '') AS place, category AS kind, published_at[:7] AS month, company_name, cents
    FROM scored_events
)
GROUP BY CUBE (place, kind, month)
HAVING count(*) > 0
