SELECT feed_id, page, outcome, attempts_used, record_count FROM api_pages
