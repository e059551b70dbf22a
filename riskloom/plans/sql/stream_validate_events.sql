SELECT arrival_no, 'rejected' AS route, reason FROM rejected_events
UNION ALL BY NAME
SELECT arrival_no, 'valid' AS route, company_name, category, severity, confidence, published_at, country
FROM validate_events
