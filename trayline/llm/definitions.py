"""Brute-force reference implementations of two corpus queries in DuckDB SQL."""

REPEATED_PASSAGES = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
starts AS (SELECT doc_id, bytes, unnest(range(octet_length(bytes) - 99)) AS start FROM texts),
windows AS (SELECT doc_id, start, bytes[start + 1 : start + 100] AS content FROM starts),
repeats AS (
    SELECT doc_id, start FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1
),
marked AS (
    SELECT *, start - lag(start, 1, start) OVER (PARTITION BY doc_id ORDER BY start) AS gap
    FROM repeats
),
numbered AS (
    SELECT *, count_if(gap > 100) OVER (PARTITION BY doc_id ORDER BY start) AS span FROM marked
),
spans AS (
    SELECT doc_id, min(start) AS start, max(start) + 100 AS stop FROM numbered GROUP BY doc_id, span
),
cuts AS (
    SELECT doc_id, list(start ORDER BY start) AS starts, list(stop ORDER BY start) AS stops
    FROM spans GROUP BY doc_id
),
kept AS (
    SELECT doc_id, bytes, coalesce(len(starts), 0) AS n_spans, list_reduce(
        [bytes[edge[1] + 1 : edge[2]]
         FOR edge IN list_zip(list_concat([0], stops), list_concat(starts, [octet_length(bytes)]))],
        lambda whole, part: whole || part
    ) AS rest
    FROM texts LEFT JOIN cuts USING (doc_id)
)
SELECT doc_id, octet_length(bytes) AS n_bytes,
    octet_length(bytes) - octet_length(rest) AS n_removed, n_spans, sha256(rest) AS kept_sha256
FROM kept
"""

EMBEDDING_NEAR_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x != 0 FOR x IN embedding])
),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""
