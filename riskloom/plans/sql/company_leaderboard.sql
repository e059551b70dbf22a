SELECT row_number() OVER (ORDER BY company_risk_score DESC, lower(company_name), company_name)::INTEGER AS place, *
FROM event_company_scores
JOIN event_top_categories USING (company_name)
QUALIFY place <= 10
