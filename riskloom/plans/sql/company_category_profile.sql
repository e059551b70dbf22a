SELECT company AS company_name, kind AS category, count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY company) AS share,
       row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, min(record_no))::INTEGER AS place,
       round(list_avg(max(cents, 5))) / 100 AS category_score
FROM scored_records
WHERE company IS NOT NULL AND kind IS NOT NULL
GROUP BY company, kind
