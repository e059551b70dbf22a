SELECT coalesce(company_name, '') AS company_name, round(list_avg(max(cents, 5))) / 100 AS company_risk_score,
       $level(company_risk_score) AS risk_level
FROM scored_records
GROUP BY 1
