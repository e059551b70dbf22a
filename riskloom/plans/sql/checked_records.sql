-- Every raw record with its cleaned fields and the first rule that it fails.
SELECT arrival_no, raw.received_at, raw.channel, raw.event_id, name.company_name, kind.category, grade.severity,
       trust.confidence, day.published_at, place.country, raw.source, raw.description,
       CASE WHEN name.company_name IS NULL THEN 'missing company name'
            WHEN kind.category IS NULL THEN 'invalid category'
            WHEN grade.severity IS NULL THEN 'invalid severity'
            WHEN trust.confidence IS NULL THEN 'invalid confidence'
            WHEN day.published_at IS NULL THEN 'invalid published date'
       END AS reason
FROM raw_events AS raw
JOIN normalize_company_names AS name USING (arrival_no)
JOIN normalize_categories AS kind USING (arrival_no)
JOIN normalize_severities AS grade USING (arrival_no)
JOIN normalize_confidences AS trust USING (arrival_no)
JOIN normalize_published_dates AS day USING (arrival_no)
JOIN normalize_countries AS place USING (arrival_no)
