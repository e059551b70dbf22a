WITH best_reports AS (
    SELECT company_name, max(cents) AS cents
    FROM story_clusters
    JOIN scored_events USING (arrival_no, company_name)
    GROUP BY company_name, story_no
), companies AS (
    SELECT company_name, round(list_avg(max(cents, 5))) / 100 AS score, count(*) AS stories
    FROM best_reports
    GROUP BY company_name
)
SELECT company_name, score AS company_risk_score, $level(score) AS risk_level,
       usual.company_risk_score AS all_events_score, stories, event_count - stories AS retellings
FROM companies
JOIN event_company_scores AS usual USING (company_name)
