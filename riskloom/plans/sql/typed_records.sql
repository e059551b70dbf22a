-- The typed records with their publication time and their points before weighting.
SELECT *, nullif(trim(company_name, $space), '') AS company, nullif(trim(category, $space), '') AS kind,
       CASE WHEN published_at SIMILAR TO '(?i)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?Z' AND published_at NOT LIKE '0000%'
            THEN try_strptime(upper(published_at), '%Y-%m-%dT%H:%M:%SZ') END AS published,
       published::DATE AS published_on,
       coalesce(severity, 0)::DECIMAL(10, 0) * 20
           * (CASE WHEN isfinite(confidence) THEN confidence ELSE 0 END)::VARCHAR::DECIMAL(24, 9) AS points
FROM scoring_records
