"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _extract_words_sql(pattern: str) -> str:
    lowered = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"regexp_extract_all({lowered}, '{pattern}')"


def _shingles(size: int) -> str:
    """Build SQL for the `size`-word shingles of `words`; a shorter, non-empty list yields one shingle."""
    count = f"greatest(len(words) - {size - 1}, least(len(words), 1))"
    return f"[array_to_string(words[n + 1 : n + {size}], ' ') FOR n IN range({count})]"


_NON_WHITESPACE = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
texts AS MATERIALIZED (SELECT doc_id, {_extract_words_sql(_NON_WHITESPACE)} AS words FROM documents),
shingles AS MATERIALIZED (SELECT DISTINCT doc_id, unnest({_shingles(5)}) AS shingle FROM texts),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
members AS MATERIALIZED (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

BENCHMARK_OVERLAP = f"""
WITH
texts AS MATERIALIZED (SELECT doc_id, {_extract_words_sql(_ALPHANUMERIC)} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_extract_words_sql(_ALPHANUMERIC)} AS words FROM benchmark),
windows AS (
    SELECT *, len(string_split(phrase, ' ')) AS width FROM (SELECT item, unnest({_shingles(10)}) AS phrase FROM items)
),
stretches AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
           unnest([array_to_string(words[n + 1 : n + width], ' ') FOR n IN range(len(words))]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
),
hits AS (SELECT doc_id, item, unnest(range(start, start + width)) AS word FROM stretches JOIN windows USING (phrase))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
