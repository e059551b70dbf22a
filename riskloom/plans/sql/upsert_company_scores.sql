WITH stored AS (
    SELECT * FROM past_ratings QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY rated_on DESC) = 1
), merged AS (
    SELECT company_name, DATE '2026-07-24' AS rated_on, company_risk_score AS rating, scored.risk_level,
           stored.rating AS previous_rating,
           CASE WHEN stored.rated_on IS NULL THEN 'inserted' ELSE 'updated' END AS change_type
    FROM company_summaries AS scored
    LEFT JOIN stored USING (company_name)
    WHERE stored.rated_on IS NULL OR stored.rated_on < DATE '2026-07-24'
)
SELECT * FROM merged
UNION ALL
SELECT *, NULL, 'retained' FROM stored WHERE company_name NOT IN (SELECT company_name FROM merged)
