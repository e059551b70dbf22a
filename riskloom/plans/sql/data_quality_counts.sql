WITH counts AS (
    SELECT (SELECT count(*) FROM rejected_events) AS rejected,
           count(*) FILTER (arrival_no > kept_arrival_no) AS duplicate,
           count(*) FILTER (clean.company_name <> raw.company_name) AS name_changed,
           count(*) FILTER (clean.category <> raw.category) AS category_changed,
           count(*) FILTER (clean.published_at <> raw.published_at) AS date_changed,
           count(*) FILTER (clean.country <> raw.country) AS country_changed,
           count(*) FILTER (coalesce(trim(raw.event_id, $space), '') = '' OR clean.country IS NULL
                            OR coalesce(trim(raw.source, $space), '') = '') AS missing_optional,
           count(*) FILTER (clean.confidence < 0.25) AS low_confidence
    FROM keyed_records AS clean
    JOIN raw_events AS raw USING (arrival_no)
)
SELECT issue, records, records / greatest((SELECT count(*) FROM raw_events), 1) AS share
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME issue VALUE records)
