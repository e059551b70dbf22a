SELECT record_no, company AS company_name,
       lag(new_level, 1, 'LOW') OVER (PARTITION BY company ORDER BY record_no) AS old_level,
       new_level, company_risk_score
FROM (
    SELECT record_no, company,
           round(list_avg(max(cents, 5) OVER (PARTITION BY company ORDER BY record_no))) / 100 AS company_risk_score,
           $level(company_risk_score) AS new_level
    FROM scored_records
    WHERE company IS NOT NULL
)
QUALIFY old_level <> new_level
