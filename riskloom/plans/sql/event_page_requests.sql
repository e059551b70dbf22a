WITH asked AS (
    SELECT DISTINCT request_id, greatest(coalesce(page, 1), 1) AS page,
           least(greatest(coalesce(page_size, 50), 1), 100) AS page_size,
           (SELECT count(*) FROM scoring_records) AS total
    FROM read_requests
    WHERE endpoint = 'page'
), numbered AS (
    SELECT record_no, row_number() OVER (ORDER BY record_no) AS place FROM scoring_records
)
SELECT request_id, page, page_size, total, ceil(total / page_size)::BIGINT AS total_pages,
       page < total_pages AS has_more,
       coalesce(list(record_no ORDER BY record_no) FILTER (record_no IS NOT NULL), []) AS record_nos
FROM asked
LEFT JOIN numbered ON place > (page::BIGINT - 1) * page_size AND place <= page::BIGINT * page_size
GROUP BY request_id, page, page_size, total
