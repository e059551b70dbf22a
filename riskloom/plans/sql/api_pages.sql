-- Every logged page with the body of its first answered attempt.
WITH answered AS (
    SELECT * FROM api_responses
    WHERE attempt BETWEEN 1 AND 3 AND http_status BETWEEN 200 AND 299
    QUALIFY row_number() OVER (PARTITION BY feed_id, page ORDER BY attempt) = 1
), judged AS (
    SELECT feed_id, page, coalesce(attempt, 3) AS attempts_used,
           CASE WHEN attempt IS NULL THEN 'unreachable'
                WHEN NOT coalesce(json_valid(body), false) THEN 'malformed'
                WHEN json_type(body) = 'OBJECT' THEN 'ok'
                ELSE 'not_object' END AS outcome,
           (CASE WHEN outcome = 'ok' THEN body ELSE '{}' END)::JSON AS envelope
    FROM (SELECT DISTINCT feed_id, page FROM api_responses)
    LEFT JOIN answered USING (feed_id, page)
)
SELECT *, json_extract(envelope, '$.results[*]') AS items,
       len([item FOR item IN items IF json_type(item) = 'OBJECT']) AS record_count,
       coalesce((envelope -> 'has_more')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}'), false)
           AS has_more
FROM judged
