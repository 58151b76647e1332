"""Corpus reports that can be expressed in plain DuckDB SQL, written for clarity, not scale."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (
    SELECT doc_id, item_id, {_ALPHANUMERIC_WORDS} AS words
    FROM (
        SELECT doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT item_id::VARCHAR AS item_id, text FROM benchmark
    )
),
windows AS (
    SELECT DISTINCT item_id, size, unnest(
        list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])
    ) AS passage
    FROM (SELECT *, least(len(words), 10) AS size FROM texts)
    WHERE item_id IS NOT NULL AND size > 0
),
passages AS (
    SELECT doc_id, starts.unnest AS start, words[start:start + size - 1] AS passage
    FROM texts, (SELECT DISTINCT size FROM windows), unnest(range(1, len(words) - size + 2)) starts
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY doc_id
),
longest AS (
    SELECT own.doc_id, start - 1 AS longest_start, item.item_id AS longest_item_id, list_position(
        [
            coalesce(own.words[start + i] = item.words[origins.unnest + i], false)
            FOR i IN range(len(item.words) + 1)
        ],
        false
    )::BIGINT - 1 AS length
    FROM passages
    JOIN windows USING (passage)
    JOIN texts AS own ON own.doc_id = passages.doc_id
    JOIN texts AS item ON item.item_id = windows.item_id,
    unnest([i FOR i IN range(1, len(item.words) + 1) IF item.words[i] = passage[1]]) origins
    QUALIFY row_number() OVER (PARTITION BY own.doc_id ORDER BY -length, start, item.item_id) = 1
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated,
    coalesce(length, 0) AS longest_match,
    longest_start,
    longest_item_id
FROM texts LEFT JOIN hits USING (doc_id) LEFT JOIN longest USING (doc_id)
WHERE doc_id IS NOT NULL
"""

DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, CASE
        WHEN len(words) < 2 THEN words
        ELSE list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])
    END AS shingles
    FROM (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents)
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY 1) USING (doc_id)
"""
