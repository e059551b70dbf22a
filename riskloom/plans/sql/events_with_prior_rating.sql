SELECT record_no, severity, rated_on, rating AS prior_rating, risk_level AS prior_level
FROM typed_records
LEFT JOIN past_ratings ON past_ratings.company_name = company AND rated_on < published_on
QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY rated_on DESC) = 1
