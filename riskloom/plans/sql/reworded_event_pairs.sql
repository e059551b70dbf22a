WITH worded AS (
    SELECT arrival_no, company_name, category, published_at[:10]::DATE AS day,
           list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+')) AS words
    FROM deduplicate_events
    WHERE len(words) > 0
)
SELECT a.arrival_no AS first_arrival_no, b.arrival_no AS second_arrival_no, company_name,
       len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
FROM worded AS a
JOIN worded AS b USING (company_name, category)
WHERE a.arrival_no < b.arrival_no AND CASE WHEN abs(a.day - b.day) <= 3 THEN similarity >= 0.7 END
