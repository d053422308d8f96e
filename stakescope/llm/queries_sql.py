"""Brute-force DuckDB implementations of the corpus queries that SQL can express exactly."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_PLAIN_WORDS} AS words, least(len(words), 13) AS width
    FROM benchmark
),
item_windows AS (
    SELECT DISTINCT item_id, width, unnest(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
    ) AS phrase
    FROM items WHERE width > 0
),
doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place, unnest(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
    ) AS phrase
    FROM docs, (SELECT DISTINCT width FROM item_windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
        FROM doc_windows JOIN item_windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

CROSS_SITE_LINES = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
),
widespread AS (
    SELECT bare, true AS goes FROM lines WHERE bare <> '' AND source <> ''
    GROUP BY bare HAVING count(DISTINCT source) >= 5
),
cleaned AS (
    SELECT doc_id, count(*) AS lines, count(goes) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), '') AS rest
    FROM lines LEFT JOIN widespread USING (bare) GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(lines, 0) AS n_lines, coalesce(removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 3, least(len(words) + 1, 2)))
    ]) AS shingles
    FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents)
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS partner FROM sets
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.partner
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(partner) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""
