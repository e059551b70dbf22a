WITH companies AS (
    SELECT company AS company_name, round(list_avg(max(cents, 5))) / 100 AS company_risk_score,
           $level(company_risk_score) AS risk_level,
           arg_min(nullif(trim(country, $space), ''), record_no) AS country, count(*) AS event_count
    FROM scored_records
    WHERE company IS NOT NULL
    GROUP BY company
), categories AS (
    SELECT company_name, list({'category': category, 'count': event_count} ORDER BY place) AS listed
    FROM company_category_profile
    WHERE place <= 3
    GROUP BY company_name
)
SELECT companies.*, coalesce(listed, []) AS top_categories
FROM companies
LEFT JOIN categories USING (company_name)
