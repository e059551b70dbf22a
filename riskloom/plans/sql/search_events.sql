SELECT row_number() OVER (ORDER BY arrival_no)::INTEGER AS place, *
FROM deduplicate_events
WHERE lower(country) = 'united states' AND lower(category) = 'financial'
QUALIFY place <= 10
