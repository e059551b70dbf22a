SELECT company_name, round(list_avg(max(cents, 5) FILTER (confidence >= 0.25))) / 100 AS company_risk_score,
       $level(company_risk_score) AS risk_level, round(list_avg(max(cents, 5))) / 100 AS all_events_score,
       count(*) FILTER (confidence >= 0.25) AS kept_events, count(*) FILTER (confidence < 0.25) AS dropped_events
FROM scored_events
GROUP BY company_name
