SELECT row_number() OVER (ORDER BY company_risk_score DESC, lower(company_name), company_name)::INTEGER AS place, *
FROM company_summaries
WHERE risk_level = 'HIGH' AND lower(country) = 'united states' AND company_risk_score >= 80
QUALIFY place <= 10
