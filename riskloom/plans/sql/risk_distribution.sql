SELECT risk_level, level_order, count(company_name) AS companies, coalesce(avg(company_risk_score), 0) AS avg_score
FROM (VALUES ('LOW', 1), ('MEDIUM', 2), ('HIGH', 3)) AS levels(risk_level, level_order)
LEFT JOIN event_company_scores USING (risk_level)
GROUP BY risk_level, level_order
