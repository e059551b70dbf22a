SELECT arrival_no, CASE WHEN confidence BETWEEN 0 AND 1 THEN confidence END AS confidence
FROM raw_numbers
