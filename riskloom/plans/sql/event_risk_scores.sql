SELECT record_no, company_name, days_old, weight::DOUBLE AS recency_weight, cents / 100 AS event_risk_score
FROM scored_records
