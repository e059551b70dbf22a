SELECT request_id, company.company_name IS NOT NULL AS found, company.company_name, company_risk_score AS risk_score,
       company.risk_level, event_count, top_categories
FROM read_requests AS asked
LEFT JOIN company_summaries AS company ON lower(company.company_name) = lower(asked.company_name)
WHERE endpoint = 'company'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY company.company_name) = 1
