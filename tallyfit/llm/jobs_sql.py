"""Reference queries for the ``jobs`` that can be expressed in DuckDB SQL."""

BOILERPLATE_LINES = r"""
WITH numbered AS (SELECT row_number() OVER () AS serial, doc_id, source, text FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (
        SELECT serial, doc_id, source, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS place
        FROM (SELECT *, coalesce(string_split(text, chr(10)), [NULL]) AS pieces FROM numbered)
    )
),
widespread AS (
    SELECT trimmed, true AS goes FROM (SELECT DISTINCT trimmed, source FROM lines WHERE trimmed <> '')
    GROUP BY trimmed HAVING count(*) >= 5
)
SELECT doc_id, source,
       if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), ''), NULL) AS text,
       count(*) FILTER (trimmed <> '') AS n_lines, count(goes) AS n_removed
FROM lines LEFT JOIN widespread USING (trimmed) GROUP BY serial, doc_id, source
"""

# Assumes doc_id is a primary key.
NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS shingle
        FROM (SELECT doc_id, len(w) AS n_words, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM worded)
        QUALIFY place <= greatest(n_words - 4, 1)
    )
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
