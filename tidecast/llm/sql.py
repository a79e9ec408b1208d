"""Independent brute-force reference implementations of selected corpus queries in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
      AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
), reach AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reach r JOIN links l ON r.other = l.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reach r GROUP BY vec_id
"""

BENCHMARK_OVERLAP = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item,
           regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM benchmark
), windows AS (
    SELECT item, least(len(w), 10) AS n, unnest(list_transform(
        range(greatest(len(w) - 9, 1)), lambda i: array_to_string(w[i + 1:i + 10], ' '))) AS phrase
    FROM items WHERE len(w) > 0
), runs AS (
    SELECT doc_id, n, unnest(range(len(w) - n + 1)) AS first, unnest(list_transform(
        range(len(w) - n + 1), lambda i: array_to_string(w[i + 1:i + n], ' '))) AS phrase
    FROM docs, (SELECT DISTINCT n FROM windows)
), hit_words AS (
    SELECT doc_id, item, unnest(range(first, first + n)) AS place
    FROM runs JOIN windows USING (phrase, n)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(hits.items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_COPY_GROUPS = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents
), copies AS MATERIALIZED (
    SELECT *, CASE WHEN len(w) > 0 THEN min(doc_id) OVER (PARTITION BY w) END AS original FROM docs
), shingles AS MATERIALIZED (
    SELECT DISTINCT original, unnest(list_transform(
        range(greatest(len(w) - 3, 1)), lambda i: array_to_string(w[i + 1:i + 4], ' '))) AS shingle
    FROM copies WHERE doc_id = original
), sizes AS MATERIALIZED (
    SELECT original, count(*) AS size FROM shingles GROUP BY original
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (original)
), links AS MATERIALIZED (
    SELECT a.original, b.original AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.original, b.original, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach AS (
    SELECT original, original AS root FROM links GROUP BY original HAVING original = min(other)
    UNION SELECT other, root FROM reach JOIN links USING (original)
), roots AS (
    SELECT original, min(root) AS root FROM reach GROUP BY original
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(root, doc_id) AS component_id
FROM copies LEFT JOIN sizes USING (original) LEFT JOIN roots USING (original)
"""
