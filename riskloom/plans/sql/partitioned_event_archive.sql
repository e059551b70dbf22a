SELECT published_at[:7] AS published_month, category, count(*) AS event_count,
       count(DISTINCT company_name) AS companies, count(DISTINCT country) AS countries,
       min(arrival_no) AS first_arrival_no, max(arrival_no) AS last_arrival_no
FROM deduplicate_events
GROUP BY published_month, category
