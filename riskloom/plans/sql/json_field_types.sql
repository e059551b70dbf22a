WITH objects AS (
    SELECT 'json_files' AS origin, file_id AS delivery,
           unnest(json_extract(CASE WHEN json_valid(content) THEN content END, '$[*]')) AS item
    FROM json_files
    UNION ALL
    SELECT 'api_responses', feed_id, unnest(items) FROM readable_api_pages WHERE NOT after_failure
), keyed AS (
    SELECT *, ['event_id', 'company_name', 'category', 'severity', 'confidence', 'published_at', 'country', 'source',
               'description'] AS raw_fields
    FROM objects
    WHERE json_type(item) = 'OBJECT'
), fields AS (
    SELECT *, lower(json_type(item, '/' || replace(replace(field, '~', '~0'), '/', '~1'))) AS kind
    FROM (SELECT *, unnest(list_distinct(list_concat(json_keys(item), raw_fields))) AS field FROM keyed)
)
SELECT origin, field,
       CASE WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' WHEN kind = 'varchar' THEN 'string'
            ELSE coalesce(kind, 'absent') END AS json_type,
       list_contains(raw_fields, field) AS known, count(*) AS records, count(DISTINCT delivery) AS deliveries
FROM fields
GROUP BY ALL
