WITH inputs AS (
    SELECT 1 AS run, DATE '2026-07-23' AS as_of, * FROM keyed_records
    UNION ALL
    SELECT 2, DATE '2026-07-24', * FROM keyed_records WHERE channel = 'csv'
), stored AS (
    SELECT run, company_name, as_of - published_at[:10]::DATE AS age,
           round(severity * 2000 * confidence::VARCHAR::DECIMAL(24, 9) * $weight(age))::BIGINT AS cents
    FROM inputs
    QUALIFY row_number() OVER (PARTITION BY run, kept_arrival_no ORDER BY arrival_no) = 1
)
SELECT company_name,
       round(list_avg(max(cents, 5) FILTER (run = 1))) / 100 AS first_score, count(*) FILTER (run = 1) AS first_events,
       round(list_avg(max(cents, 5) FILTER (run = 2))) / 100 AS second_score, count(*) FILTER (run = 2) AS second_events
FROM stored
GROUP BY company_name
