WITH busiest AS (
    SELECT trim(source, $space) AS outlet FROM keyed_records WHERE outlet <> ''
    GROUP BY outlet ORDER BY count(*) DESC, outlet LIMIT 1
), marked AS (
    SELECT *, coalesce(trim(source, $space) = (SELECT outlet FROM busiest), false) AS withdrawn,
           DATE '2026-07-24' - published_at[:10]::DATE AS age,
           round(severity * 2000 * confidence::VARCHAR::DECIMAL(24, 9) * $weight(age))::BIGINT AS cents
    FROM keyed_records
), records AS (
    SELECT *, arrival_no = kept_arrival_no AS was_kept,
           min(arrival_no) FILTER (NOT withdrawn) OVER (PARTITION BY kept_arrival_no) AS successor
    FROM marked
)
SELECT company_name, count(successor) FILTER (withdrawn AND was_kept) AS replaced_events,
       count(*) FILTER (withdrawn AND was_kept AND successor IS NULL) AS removed_events,
       round(list_avg(max(cents, 5) FILTER (was_kept))) / 100 AS old_score, $level(old_score) AS old_level,
       round(list_avg(max(cents, 5) FILTER (arrival_no = successor))) / 100 AS new_score, $level(new_score) AS new_level
FROM records
GROUP BY company_name
HAVING bool_or(withdrawn AND was_kept)
