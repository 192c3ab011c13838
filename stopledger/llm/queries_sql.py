"""Straightforward DuckDB reference SQL that defines the expected results of the exact queries."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.components, v.components)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), frequent AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN frequent USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal FROM documents
)
SELECT doc_id, min(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
    doc_id = min(doc_id) OVER equals AS kept, sha256(normal) AS text_sha256
FROM texts
WINDOW equals AS (PARTITION BY normal)
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter
    FROM orders, range(1, 6) AS numbers(step)
    WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS MATERIALIZED (
    SELECT part, quality, toxic, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), played AS (
    SELECT *, contains(failed, letter) AS fails, translate(failed, filter_order[:step - 1], '') <> failed AS is_gone
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
        count(*) FILTER (fails AND NOT is_gone) AS removed,
        count(*) FILTER (fails AND is_gone) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (fails AND NOT is_gone AND quality = 1) AS good_lost,
        count(*) FILTER (fails AND NOT is_gone AND toxic = 1) AS toxic_lost
    FROM played
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""
