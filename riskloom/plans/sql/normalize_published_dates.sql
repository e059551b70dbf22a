WITH tidied AS (
    SELECT arrival_no, upper(regexp_replace(trim(published_at, $space), '[' || $space || ']+', ' ', 'g')) AS written
    FROM raw_events
), parsed AS (
    SELECT arrival_no, CASE
        WHEN written SIMILAR TO '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?Z' THEN try_strptime(written, '%Y-%m-%dT%H:%M:%SZ')
        WHEN written SIMILAR TO '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?' THEN try_strptime(written, '%Y-%m-%d %H:%M:%S')
        WHEN written SIMILAR TO '\d{4}/\d\d?/\d\d? \d\d?:\d\d?' THEN try_strptime(written, '%Y/%m/%d %H:%M')
        WHEN written SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN try_strptime(written, '%d-%m-%Y')
        WHEN written SIMILAR TO '[A-Z]+ \d\d?, \d{4}' THEN try_strptime(written, '%B %d, %Y')
        WHEN written SIMILAR TO '\d\d? [A-Z]{3} \d{4}' THEN try_strptime(written, '%d %b %Y')
    END AS published
    FROM tidied
)
SELECT arrival_no, CASE WHEN year(published) >= 1 THEN strftime(published, '%Y-%m-%dT%H:%M:%SZ') END AS published_at
FROM parsed
