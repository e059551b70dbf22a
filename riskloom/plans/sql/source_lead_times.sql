SELECT early.outlet AS leader, late.outlet AS follower, count(*) AS shared_events,
       avg((epoch_us(late.received_at) - epoch_us(early.received_at)) / 3600e6) AS mean_lag_hours
FROM (SELECT * FROM first_reports QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY event)) AS early
JOIN first_reports AS late ON late.event = early.event AND late.outlet <> early.outlet
GROUP BY ALL
