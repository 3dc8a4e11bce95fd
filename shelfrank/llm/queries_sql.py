"""Brute-force DuckDB SQL reference implementations of the corpus queries."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 1) + 1), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
), partners AS (
    SELECT one AS doc_id, count(*) AS n_partners FROM links WHERE one <> other GROUP BY 1
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, coalesce(n_partners, 0) AS n_links
FROM sizes JOIN reached USING (doc_id) LEFT JOIN partners USING (doc_id) GROUP BY 1, 2, 4
"""

REPEATED_BYTE_STRINGS = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS body FROM documents
), places AS MATERIALIZED (
    SELECT doc_id, place, hex(body[place:place]) AS own_byte,
        CASE WHEN place + 199 <= octet_length(body) THEN md5_number(body[place:place + 199]) END
            AS window_digest
    FROM (SELECT *, unnest(range(1, octet_length(body) + 1)) AS place FROM texts)
), repeated AS (
    SELECT window_digest, true AS repeats FROM places GROUP BY 1 HAVING count(*) > 1
), covered AS (
    SELECT doc_id, place, own_byte,
        count(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) > 0 AS removed
    FROM places LEFT JOIN repeated USING (window_digest)
), runs AS (
    SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS continues
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND NOT continues) AS n_spans,
    sha256(unhex(coalesce(string_agg(own_byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""
