SELECT feed_id, page, record_pos, after_failure, item ->> 'event_id' AS event_id,
       item ->> 'company_name' AS company_name, item ->> 'category' AS category, item ->> 'severity' AS severity,
       item ->> 'confidence' AS confidence, item ->> 'published_at' AS published_at, item ->> 'country' AS country,
       item ->> 'source' AS source, item ->> 'description' AS description
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS record_pos FROM readable_api_pages)
WHERE json_type(item) = 'OBJECT'
