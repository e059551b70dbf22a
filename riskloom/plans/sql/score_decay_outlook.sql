WITH days AS (
    SELECT company, greatest(published_on + unnest([8, 31]), DATE '2026-07-25') AS day FROM typed_records
), scores AS (
    SELECT company AS company_name, day, round(list_avg(max(cents, 5))) / 100 AS score, $level(score) AS level
    FROM (
        SELECT company, day, coalesce(day - published_on, 999) AS age,
               round(least(points * $weight(age), 100) * 100)::BIGINT AS cents
        FROM (SELECT DISTINCT * FROM days)
        JOIN typed_records USING (company)
    )
    GROUP BY company, day
), compared AS (
    SELECT *, score < company_risk_score AND level <> risk_level AS is_lower
    FROM company_summaries
    JOIN scores USING (company_name)
)
SELECT company_name, company_risk_score, risk_level, min(day) FILTER (is_lower) AS drop_date,
       arg_min(level, day) FILTER (is_lower) AS level_after, arg_max(score, day) AS floor_score
FROM compared
GROUP BY ALL
