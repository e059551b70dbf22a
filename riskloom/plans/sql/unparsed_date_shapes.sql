WITH unparsed AS (
    SELECT arrival_no, reason, trim(raw.published_at, $space) AS written
    FROM raw_events AS raw
    JOIN checked_records AS checked USING (arrival_no)
    WHERE checked.published_at IS NULL AND written <> ''
)
SELECT regexp_replace(regexp_replace(written, '\p{L}+', 'a', 'g'), '[0-9]', '9', 'g') AS shape, count(*) AS records,
       count(*) FILTER (reason = 'invalid published date') AS recoverable, arg_min(written, arrival_no) AS example
FROM unparsed
GROUP BY shape
