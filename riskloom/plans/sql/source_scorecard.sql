SELECT coalesce(trim(raw.source, $space), '') AS source, count(*) AS received,
       count(*) FILTER (kept_arrival_no IS NULL) AS rejected,
       count(*) FILTER (arrival_no > kept_arrival_no) AS duplicates,
       count(*) FILTER (arrival_no = kept_arrival_no) AS kept,
       count(*) FILTER (kept_arrival_no IS NULL) / count(*) AS reject_rate,
       avg(clean.confidence) AS mean_confidence,
       median((epoch_us(raw.received_at) - epoch_us(clean.published_at::TIMESTAMP)) / 3600e6) AS median_delay_hours
FROM raw_events AS raw
LEFT JOIN keyed_records AS clean USING (arrival_no)
GROUP BY 1
