SELECT window_start, coalesce(kind, '') AS category, count(*) FILTER (NOT is_late) AS event_count,
       count(*) FILTER (is_late) AS late_count, avg(severity) FILTER (NOT is_late) AS mean_severity
FROM (
    SELECT published_on - unnest(range(7))::INTEGER AS window_start, kind, severity,
           received_at > published + INTERVAL 168 HOUR AS is_late
    FROM typed_records
    WHERE published IS NOT NULL
)
GROUP BY ALL
