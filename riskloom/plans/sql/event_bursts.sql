WITH daily AS (
    SELECT company, published_on AS day, count(*) AS events
    FROM typed_records
    WHERE company IS NOT NULL AND published IS NOT NULL
    GROUP BY ALL
)
SELECT daily.company AS company_name, daily.day AS burst_date, daily.events AS event_count,
       coalesce(sum(earlier.events), 0)::BIGINT AS prior_count, 28 * daily.events / sum(earlier.events) AS ratio
FROM daily
LEFT JOIN daily AS earlier ON earlier.company = daily.company AND earlier.day BETWEEN daily.day - 28 AND daily.day - 1
GROUP BY daily.company, daily.day, daily.events
HAVING event_count >= 3 AND 28 * event_count > 3 * prior_count
