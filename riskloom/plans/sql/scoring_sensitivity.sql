WITH scenarios AS (
    SELECT top_k, unnest([true, false]) AS recency FROM (SELECT unnest([1, 3, 5, 10]) AS top_k)
), best AS (
    SELECT max(cents, 10) AS weighted, max(round(least(points, 100) * 100)::BIGINT, 10) AS unweighted
    FROM scored_records
    WHERE company IS NOT NULL
    GROUP BY company
), levels AS (
    SELECT top_k, recency, round(list_avg(weighted[:5])) AS usual_cents,
           round(list_avg((CASE WHEN recency THEN weighted ELSE unweighted END)[:top_k])) AS cents,
           (usual_cents >= 4000)::INTEGER + (usual_cents >= 7000)::INTEGER AS usual,
           (cents >= 4000)::INTEGER + (cents >= 7000)::INTEGER AS level
    FROM scenarios
    LEFT JOIN best ON true
)
SELECT top_k, recency, count(*) FILTER (level = 0) AS low_companies, count(*) FILTER (level = 1) AS medium_companies,
       count(*) FILTER (level = 2) AS high_companies, count(*) FILTER (level > usual) AS moved_up,
       count(*) FILTER (level < usual) AS moved_down
FROM levels
GROUP BY ALL
