-- Each named source's first record of each described event.
SELECT kept_arrival_no AS event, trim(source, $space) AS outlet, arrival_no, received_at, severity
FROM keyed_records
WHERE key_description <> '' AND outlet <> ''
QUALIFY row_number() OVER (PARTITION BY event, outlet ORDER BY arrival_no) = 1
