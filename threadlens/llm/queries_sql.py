"""All-pairs DuckDB SQL reference implementations for some of :mod:`threadlens.llm.queries`."""

_REACHABILITY_CTE = """
reach(node, reached) AS (
    SELECT a, a FROM links
    UNION
    SELECT node, b FROM reach JOIN links ON a = reached
), components AS (
    SELECT node, min(reached) AS lowest FROM reach GROUP BY node
)
"""

DOCUMENT_DUPLICATES_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(words[n : n + 4], ' ')
                          FOR n IN generate_series(1, greatest(len(words) - 4, sign(len(words))))])
               AS shingles
    FROM worded
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM held x JOIN held y USING (shingle)
    GROUP BY a, b, x.size, y.size
    HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))
), {_REACHABILITY_CTE}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(lowest, doc_id) AS component_id
FROM sets LEFT JOIN components ON node = doc_id
"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON x.label = y.label AND len(x.vector) = len(y.vector)
    WHERE x.vec_id <> y.vec_id AND list_cosine_similarity(x.vector, y.vector) >= 0.98
), {_REACHABILITY_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       coalesce(lowest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON node = vec_id
"""
