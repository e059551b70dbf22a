WITH counted AS (
    SELECT record_no, company, kind, epoch(published) AS moment, count(*) OVER (PARTITION BY kind) AS first_events
    FROM typed_records
    WHERE company IS NOT NULL AND kind IS NOT NULL AND published IS NOT NULL
), followed AS (
    SELECT earlier.record_no, earlier.kind AS first_category, later.kind AS next_category, earlier.first_events,
           min(later.moment - earlier.moment) / 86400 AS lag_days
    FROM counted AS earlier
    JOIN counted AS later ON later.company = earlier.company AND later.kind <> earlier.kind
        AND later.moment > earlier.moment AND later.moment <= earlier.moment + 720 * 3600
    GROUP BY ALL
)
SELECT first_category, next_category, first_events, count(*) AS followed_events,
       count(*) / first_events AS follow_rate, avg(lag_days) AS mean_lag_days
FROM followed
GROUP BY first_category, next_category, first_events
