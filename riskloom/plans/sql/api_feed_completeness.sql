WITH feeds AS (
    SELECT feed_id, count(page)::INTEGER AS pages_read, coalesce(sum(record_count), 0)::BIGINT AS records_read,
           bool_or(NOT has_more) AS ended,
           max(try_cast(envelope ->> 'total' AS BIGINT))
               FILTER (page = 1 AND json_type(envelope, '$.total') IN ('BIGINT', 'UBIGINT')) AS declared_total
    FROM (SELECT DISTINCT feed_id FROM api_responses)
    LEFT JOIN (SELECT * FROM readable_api_pages WHERE NOT after_failure) USING (feed_id)
    GROUP BY feed_id
)
SELECT feeds.feed_id, pages_read, records_read,
       CASE WHEN ended THEN 'end' ELSE coalesce(outcome, 'unreachable') END AS stop_reason,
       declared_total, declared_total - records_read AS missing_records
FROM feeds
LEFT JOIN api_pages ON api_pages.feed_id = feeds.feed_id AND page = pages_read + 1
