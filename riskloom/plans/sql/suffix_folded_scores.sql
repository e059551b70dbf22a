WITH RECURSIVE shortened AS (
    SELECT DISTINCT company_name, company_name AS folded FROM keyed_records
    UNION
    SELECT company_name, trim(regexp_replace(folded, ',? (Pvt\.? )?Ltd\.?$', ''), ' ') AS shorter
    FROM shortened
    WHERE shorter <> ''
), records AS (
    SELECT folded, company_name AS variant, DATE '2026-07-24' - published_at[:10]::DATE AS age,
           round(severity * 2000 * confidence::VARCHAR::DECIMAL(24, 9) * $weight(age))::BIGINT AS cents,
           arrival_no = min(arrival_no) OVER (PARTITION BY lower(folded), key_category, key_description) AS survives
    FROM keyed_records
    JOIN (SELECT company_name, arg_min(folded, length(folded)) AS folded FROM shortened GROUP BY ALL)
        USING (company_name)
)
SELECT folded AS company_name, round(list_avg(max(cents, 5) FILTER (survives))) / 100 AS company_risk_score,
       $level(company_risk_score) AS risk_level, count(*) FILTER (survives) AS event_count,
       count(DISTINCT variant) AS name_variants
FROM records
GROUP BY folded
HAVING event_count > 0
