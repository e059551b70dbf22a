SELECT arrival_no, CASE WHEN trunc(severity) BETWEEN 1 AND 5 THEN trunc(severity)::INTEGER END AS severity
FROM raw_numbers
