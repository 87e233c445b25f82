"""Brute-force DuckDB SQL reference implementations of selected queries, used as test oracles."""

NEAREST_NEIGHBOURS_SQL = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT q.vec_id AS query_id,
       (row_number() OVER (
           PARTITION BY q.vec_id ORDER BY list_dot_product(q.vector, c.vector) DESC, c.vec_id
       ))::INT AS rank,
       c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
FROM quantised q
JOIN quantised c ON c.vec_id <> q.vec_id
WHERE q.vec_id % 20 = 0
QUALIFY rank <= 20
"""

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a
    JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached r
GROUP BY vec_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS shingle
    FROM numbered
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT c.doc_id, other
    FROM common c JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""
