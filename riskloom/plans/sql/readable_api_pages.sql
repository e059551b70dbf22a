-- The sound pages up to a feed's announced end, and whether a lower page failed.
SELECT *, page > row_number() OVER in_order AS after_failure
FROM api_pages
WHERE page >= 1 AND outcome = 'ok'
WINDOW in_order AS (PARTITION BY feed_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY coalesce(bool_and(has_more) OVER in_order, true)
