SELECT checked.received_at::DATE AS received_date, checked.channel, count(*) AS received_records,
       count(reason) AS rejected_records, count(*) FILTER (arrival_no > kept_arrival_no) AS duplicate_records,
       count(*) FILTER (arrival_no = kept_arrival_no) AS new_events
FROM checked_records AS checked
LEFT JOIN keyed_records USING (arrival_no)
GROUP BY ALL
