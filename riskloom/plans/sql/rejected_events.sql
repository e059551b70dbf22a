SELECT raw.* EXCLUDE (received_at, channel), reason
FROM raw_events AS raw
JOIN checked_records USING (arrival_no)
WHERE reason IS NOT NULL
