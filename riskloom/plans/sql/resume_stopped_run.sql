SELECT 'completed' AS status,
       (SELECT count(*) FROM raw_events) AS received_records,
       (SELECT count(*) FROM validate_events) AS valid_records,
       (SELECT count(*) FROM rejected_events) AS rejected_records,
       (SELECT count(*) FROM duplicate_report) AS duplicate_records,
       count(DISTINCT company_name) AS companies_processed, count(*) AS stored_events
FROM deduplicate_events
