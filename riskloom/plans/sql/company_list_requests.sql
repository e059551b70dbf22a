SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id ORDER BY company_risk_score DESC, lower(company.company_name), company.company_name
       )::INTEGER AS place,
       company.* EXCLUDE (top_categories)
FROM (SELECT DISTINCT * FROM read_requests WHERE endpoint = 'companies') AS asked
JOIN company_summaries AS company
    ON (coalesce(asked.risk_level, '') = '' OR upper(asked.risk_level) = company.risk_level)
    AND (coalesce(asked.country, '') = '' OR lower(asked.country) = lower(company.country))
    AND (minimum_score IS NULL OR company_risk_score >= minimum_score)
QUALIFY place <= coalesce(row_limit, 10)
