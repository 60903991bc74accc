"""Brute-force DuckDB reference queries for the expected text and embedding near-duplicate results."""

_COMPONENTS_SQL = """
reached(id, other) AS (
    SELECT id, other FROM links WHERE other < id
    UNION
    SELECT links.id, reached.other FROM links JOIN reached ON links.other = reached.id
),
roots AS (SELECT id, min(other) AS root FROM reached GROUP BY id)"""

TEXT_DUPLICATES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
overlapping AS (
    SELECT a.doc_id AS id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    WHERE a.doc_id != b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT id, other FROM overlapping JOIN sizes a ON a.doc_id = id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
),{_COMPONENTS_SQL}
SELECT doc_id, coalesce(size, 0) AS n_shingles, least(doc_id, root) AS component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN roots ON id = doc_id
"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
),{_COMPONENTS_SQL},
degrees AS (SELECT id AS vec_id, count(*) AS degree FROM links GROUP BY id)
SELECT vec_id, coalesce(degree, 0) AS n_links, least(vec_id, root) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN degrees USING (vec_id) LEFT JOIN roots ON id = vec_id
"""
