SELECT arrival_no, alias.category
FROM raw_events AS raw
LEFT JOIN category_aliases AS alias ON spelling = lower(trim(raw.category, $space))
