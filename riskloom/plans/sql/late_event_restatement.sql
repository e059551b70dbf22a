SELECT company AS company_name, round(list_avg(max(cents, 5) FILTER (known))) / 100 AS known_score,
       $level(known_score) AS known_level, round(list_avg(max(cents, 5))) / 100 AS restated_score,
       $level(restated_score) AS restated_level, count(*) FILTER (NOT known) AS late_records
FROM (
    SELECT company, received_at < TIMESTAMP '2026-07-01' AS known, DATE '2026-06-30' - published_on AS age,
           round(least(points * $weight(age), 100) * 100)::BIGINT AS cents
    FROM typed_records
    WHERE company IS NOT NULL AND age >= 0
)
GROUP BY company
