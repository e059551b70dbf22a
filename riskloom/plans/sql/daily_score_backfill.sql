SELECT as_of_date, company AS company_name, round(list_avg(max(cents, 5))) / 100 AS company_risk_score,
       $level(company_risk_score) AS risk_level, count(*) AS event_count
FROM (
    SELECT as_of_date, company, as_of_date - published_on AS age,
           round(least(points * $weight(age), 100) * 100)::BIGINT AS cents
    FROM (SELECT DATE '2026-06-25' + unnest(range(30))::INTEGER AS as_of_date)
    JOIN typed_records ON published_on <= as_of_date AND company IS NOT NULL
)
GROUP BY as_of_date, company
