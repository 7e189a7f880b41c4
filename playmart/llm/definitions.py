"""Reference DuckDB SQL queries that define the expected output of corpus jobs for the tests."""

CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
placed AS (
    SELECT row_no, is_item, id, least(len(words), 10) AS size,
           unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
),
runs AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
),
windows AS (SELECT id, size, run FROM runs WHERE is_item AND len(run) = size),
offered AS (
    SELECT row_no, place, run[1:sizes.size] AS run
    FROM runs, (SELECT DISTINCT size FROM windows) AS sizes
    WHERE NOT is_item
),
hits AS (
    SELECT row_no, coalesce(id::VARCHAR, '') AS item, unnest(range(place, place + size)) AS hit
    FROM offered JOIN windows USING (run)
),
found AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (row_no)
WHERE NOT is_item
"""
