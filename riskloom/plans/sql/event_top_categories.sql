-- The three commonest categories per company of the deduplicated events.
SELECT company_name, list({'category': category, 'count': events} ORDER BY events DESC, first_no)[:3] AS top_categories
FROM (
    SELECT company_name, category, count(*) AS events, min(arrival_no) AS first_no
    FROM deduplicate_events
    GROUP BY ALL
)
GROUP BY company_name
