-- The typed records scored as of the report date.
SELECT *, coalesce(DATE '2026-07-24' - published_on, 999)::INTEGER AS days_old,
       $weight(days_old) AS weight,
       round(least(points * weight, 100) * 100)::BIGINT AS cents
FROM typed_records
