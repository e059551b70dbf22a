-- The deduplicated events scored as of the report date.
SELECT *, DATE '2026-07-24' - published_at[:10]::DATE AS days_old,
       $weight(days_old) AS weight,
       round(severity * 2000 * confidence::VARCHAR::DECIMAL(24, 9) * weight)::BIGINT AS cents
FROM deduplicate_events
