SELECT event_id, count(*) AS records, count(DISTINCT kept_arrival_no) AS distinct_events,
       count(DISTINCT company_name) AS companies, min(arrival_no) AS first_arrival_no,
       count(DISTINCT kept_arrival_no) > 1 AS collision
FROM keyed_records
WHERE trim(event_id, $space) <> ''
GROUP BY event_id
HAVING count(*) > 1
