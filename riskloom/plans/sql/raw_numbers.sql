-- Severity and confidence as doubles, where they are written as plain decimal numbers.
SELECT arrival_no,
       CASE WHEN regexp_full_match(trim(severity, $space), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(trim(severity, $space) AS DOUBLE) END AS severity,
       CASE WHEN regexp_full_match(trim(confidence, $space), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(trim(confidence, $space) AS DOUBLE) END AS confidence
FROM raw_events
