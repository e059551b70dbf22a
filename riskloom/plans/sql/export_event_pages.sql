SELECT (place + 49) // 50 AS page, 50 AS page_size, total, (total + 49) // 50 AS total_pages,
       max(place) < total AS has_more, count(*)::INTEGER AS record_count,
       min(record_no) AS first_record_no, max(record_no) AS last_record_no
FROM (SELECT record_no, row_number() OVER (ORDER BY record_no) AS place, count(*) OVER () AS total FROM scoring_records)
GROUP BY page, total
