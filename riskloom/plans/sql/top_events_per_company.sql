SELECT company AS company_name,
       row_number() OVER (PARTITION BY company ORDER BY cents DESC, record_no)::INTEGER AS place,
       record_no, category, days_old, cents / 100 AS event_risk_score
FROM scored_records
WHERE company IS NOT NULL
QUALIFY place <= 5
