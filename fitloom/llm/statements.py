"""Simple DuckDB reference queries for two of the jobs. Tests compare each job's output against its query."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

BENCHMARK_OVERLAP = r"""
WITH numbered AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS serial,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), following AS MATERIALIZED (
    SELECT is_item, id, serial, place,
           list(word) OVER (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM (SELECT is_item, id, serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered)
), phrases AS (
    SELECT id AS item_id, next_words AS phrase, len(next_words) AS size
    FROM following WHERE is_item AND (place = 1 OR len(next_words) = 10)
), occurrences AS (
    SELECT serial, item_id, unnest(range(place, place + size)) AS hit
    FROM (
        SELECT serial, place, next_words[1:size] AS phrase
        FROM following, (SELECT DISTINCT size FROM phrases) WHERE NOT is_item
    ) JOIN phrases USING (phrase)
), hits AS (
    SELECT serial, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM occurrences GROUP BY serial
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM numbered LEFT JOIN hits USING (serial)
WHERE NOT is_item
"""
