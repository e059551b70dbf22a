-- Both scores are taken from all records here, which the working ones must equal.
WITH placed AS (
    SELECT company, record_no, cents, days_old > 30 AS settled, days_old + 14 AS later_age,
           round(least(points * $weight(later_age), 100) * 100)::BIGINT AS later_cents,
           row_number() OVER (PARTITION BY company, days_old > 30 ORDER BY cents DESC, record_no) AS place
    FROM scored_records
    WHERE company IS NOT NULL
)
SELECT company AS company_name, count(*) FILTER (NOT settled OR place <= 5) AS working_records,
       count(*) FILTER (settled AND place > 5) AS archived_records,
       coalesce(list(record_no ORDER BY record_no) FILTER (settled AND place <= 5), []) AS settled_record_nos,
       round(list_avg(max(cents, 5))) / 100 AS company_risk_score,
       round(list_avg(max(later_cents, 5))) / 100 AS later_score
FROM placed
GROUP BY company
