-- The valid records with their duplicate key and the first arrival of that key.
SELECT *, min(arrival_no) OVER (PARTITION BY key_company, key_category, key_description) AS kept_arrival_no
FROM (
    SELECT * EXCLUDE (reason), lower(company_name) AS key_company, lower(trim(category, $space)) AS key_category,
           lower(trim(coalesce(description, ''), $space)) AS key_description
    FROM checked_records
    WHERE reason IS NULL
)
