SELECT arrival_no, company_name, category, severity, confidence, published_at, description FROM deduplicate_events
