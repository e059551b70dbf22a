WITH records AS (
    SELECT company, cents, received_at < TIMESTAMP '2026-07-24' AS is_old, days_old - 1 AS age,
           round(least(points * $weight(age), 100) * 100)::BIGINT AS old_cents
    FROM scored_records
    WHERE company IS NOT NULL
)
SELECT company AS company_name, round(list_avg(max(old_cents, 5) FILTER (is_old))) / 100 AS old_score,
       $level(old_score) AS old_level, round(list_avg(max(cents, 5))) / 100 AS new_score,
       $level(new_score) AS new_level,
       CASE WHEN old_score IS NULL THEN 'new_company'
            WHEN round(list_avg(max(cents, 5) FILTER (is_old))) / 100 = new_score THEN 'ageing'
            ELSE 'new_events' END AS cause
FROM records
GROUP BY company
HAVING old_score IS DISTINCT FROM new_score
