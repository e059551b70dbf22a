-- Score, level, first country and event count per company of the deduplicated events.
SELECT company_name, round(list_avg(max(cents, 5))) / 100 AS company_risk_score,
       $level(company_risk_score) AS risk_level, arg_min(country, arrival_no) AS country, count(*) AS event_count
FROM scored_events
GROUP BY company_name
