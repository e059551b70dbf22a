SELECT company_name, count(*) FILTER (by_csv = records) AS csv_only, count(*) FILTER (by_csv = 0) AS api_only,
       count(*) FILTER (by_csv BETWEEN 1 AND records - 1) AS in_both
FROM (
    SELECT arg_min(company_name, arrival_no) AS company_name, count(*) AS records,
           count(*) FILTER (channel = 'csv') AS by_csv
    FROM keyed_records
    GROUP BY kept_arrival_no
)
GROUP BY company_name
