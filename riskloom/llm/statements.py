"""Reference DuckDB SQL for two of the queries, used by tests to verify their results. Not designed to scale."""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors AS asking, vectors AS other
    WHERE asking.vec_id % 20 = 0 AND other.vec_id <> asking.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS stretch
    FROM texts
    WHERE doc_id IS NULL AND len(words) > 0
), stretches AS (
    SELECT doc_id, start, (list(word) OVER onwards)[:size] AS stretch
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts),
         (SELECT DISTINCT size FROM windows)
    WINDOW onwards AS (PARTITION BY doc_id, size ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM stretches JOIN windows USING (stretch)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
