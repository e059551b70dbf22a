SELECT arrival_no, kept_arrival_no, event_id, severity, confidence, published_at,
       key_company, key_category, key_description
FROM keyed_records
WHERE arrival_no > kept_arrival_no
