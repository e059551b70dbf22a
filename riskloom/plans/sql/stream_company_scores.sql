SELECT * FROM event_company_scores
