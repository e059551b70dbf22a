WITH marked AS (
    SELECT *, coalesce(published > lag(published) OVER in_time + INTERVAL 72 HOUR, true) AS starts
    FROM typed_records
    WHERE company IS NOT NULL AND published IS NOT NULL
    WINDOW in_time AS (PARTITION BY company ORDER BY published)
)
SELECT company AS company_name, episode_no, min(published) AS started_at, max(published) AS ended_at,
       count(*) AS event_count, count(DISTINCT kind) AS categories, max(severity) AS max_severity
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY company ORDER BY published)::INTEGER AS episode_no FROM marked)
GROUP BY company, episode_no
