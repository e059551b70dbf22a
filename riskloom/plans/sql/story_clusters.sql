WITH RECURSIVE links AS (
    SELECT first_arrival_no AS a, second_arrival_no AS b FROM reworded_event_pairs
    UNION ALL
    SELECT second_arrival_no, first_arrival_no FROM reworded_event_pairs
), reached AS (
    SELECT arrival_no, company_name, arrival_no AS other FROM deduplicate_events
    UNION
    SELECT arrival_no, company_name, b FROM reached JOIN links ON a = other
)
SELECT *, count(*) OVER (PARTITION BY story_no) AS story_size
FROM (SELECT arrival_no, company_name, min(other) AS story_no FROM reached GROUP BY ALL)
