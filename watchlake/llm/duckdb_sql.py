"""Brute-force DuckDB SQL reference queries that compute exact results for the tests."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
places AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM places
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING)
    QUALIFY place = 0 OR place + 5 <= n
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
),
degrees AS (SELECT one AS doc_id, count(*) AS degree FROM links WHERE one <> other GROUP BY ALL)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id,
    coalesce(degree, 0) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY ALL
"""

BENCHMARK_CONTAMINATION = f"""
WITH
texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS} AS words, least(len(words), 13) AS width
    FROM benchmark WHERE width > 0
),
windows AS (
    SELECT item, width, words[place + 1 : place + width] AS gram
    FROM items, unnest(range(len(words) - width + 1)) AS starts(place)
),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING
    ) AS words
    FROM places
),
grams AS (
    SELECT doc_id, place, width, words[:width] AS gram
    FROM ahead, (SELECT DISTINCT width FROM items)
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS place
    FROM grams JOIN windows USING (width, gram)
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS words_hit, count(DISTINCT item) AS items_hit,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
    coalesce(items_hit, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""
