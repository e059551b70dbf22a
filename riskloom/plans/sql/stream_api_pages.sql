SELECT feed_id, pages_read + 1 AS next_page, stop_reason = 'end' AS finished, records_read AS records_released
FROM api_feed_completeness
