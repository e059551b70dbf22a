SELECT kept_arrival_no, arg_min(company_name, arrival_no) AS company_name,
       arg_min(severity, arrival_no) AS kept_severity, count(*) AS records,
       count(DISTINCT nullif(trim(source, $space), '')) AS sources,
       min(severity) AS min_severity, max(severity) AS max_severity,
       min(confidence) AS min_confidence, max(confidence) AS max_confidence,
       max(severity) > arg_min(severity, arrival_no) AS understated
FROM keyed_records
GROUP BY kept_arrival_no
HAVING count(*) > 1
