SELECT csv.arrival_no AS csv_arrival_no, api.arrival_no AS api_arrival_no, csv.company_name, csv.category,
       (epoch_us(api.received_at) - epoch_us(csv.received_at)) / 1e6 AS lag_seconds,
       csv.severity = api.severity AS same_severity
FROM keyed_records AS csv
JOIN keyed_records AS api USING (kept_arrival_no)
WHERE csv.channel = 'csv' AND api.channel = 'api' AND csv.key_description <> '' AND abs(lag_seconds) <= 48 * 3600
