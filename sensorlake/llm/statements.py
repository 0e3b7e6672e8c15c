"""Results of the corpus queries stated in DuckDB's SQL, by brute force. Tests compare the two."""

EXACT_COPIES_SQL = r"""
    WITH normalized AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
    )
    SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
    FROM normalized WINDOW equal AS (PARTITION BY text)
"""

SIMILAR_DOCUMENTS_SQL = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM split WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), shared AS (
        SELECT a.doc_id AS a_id, b.doc_id AS b_id, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT a_id, b_id FROM shared JOIN sizes a ON a.doc_id = a_id JOIN sizes b ON b.doc_id = b_id
        WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
    ), reached(doc_id, other_id) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, b_id FROM reached JOIN links ON a_id = other_id
    )
    SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
