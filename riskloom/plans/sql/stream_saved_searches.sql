SELECT request_id, coalesce(sum(records), 0)::BIGINT AS matches, max(record_no) AS last_record_no,
       max(severity) AS max_severity
FROM (SELECT DISTINCT * FROM read_requests WHERE endpoint = 'events') AS asked
LEFT JOIN (
    SELECT country, category, count(*) AS records, max(record_no) AS record_no, max(severity) AS severity
    FROM scoring_records
    GROUP BY ALL
) AS seen
    ON lower(coalesce(asked.country, '')) IN ('', lower(seen.country))
    AND lower(coalesce(asked.category, '')) IN ('', lower(seen.category))
GROUP BY request_id
