"""DuckDB reference SQL for the corpus queries that have exact results."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_DUPLICATES = rf"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
        lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

LINE_DEDUP = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines,
        string_split({_LOWERCASE_TEXT}, chr(10)) AS folded
    FROM documents
),
keyed AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place,
        regexp_replace(unnest(folded), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM split
),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""
