WITH retried AS (
    SELECT arrival_no, reason, lower(clean.company_name) AS key_company, lower(clean.category) AS key_category,
           lower(trim(coalesce(raw.description, ''), $space)) AS key_description,
           trim(raw.published_at, $space) AS written,
           coalesce(reason = 'invalid published date' AND written SIMILAR TO '\d{4}-\d\d-\d\d'
                    AND year(try_cast(written AS DATE)) >= 1, false) AS is_valid
    FROM checked_records AS clean
    JOIN raw_events AS raw USING (arrival_no)
    WHERE reason IS NOT NULL
)
SELECT arrival_no, reason AS old_reason,
       CASE WHEN NOT is_valid THEN 'rejected'
            WHEN kept_arrival_no IS NOT NULL OR arrival_no > min(arrival_no) OVER same_event THEN 'duplicate'
            ELSE 'recovered' END AS outcome,
       CASE WHEN is_valid THEN written || 'T00:00:00Z' END AS published_at
FROM retried
LEFT JOIN (SELECT DISTINCT key_company, key_category, key_description, kept_arrival_no FROM keyed_records)
    USING (key_company, key_category, key_description)
WINDOW same_event AS (PARTITION BY is_valid, key_company, key_category, key_description)
