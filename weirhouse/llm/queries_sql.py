"""Brute-force DuckDB SQL reference implementations of the jobs in ``queries`` that use no trained model."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WHITESPACE_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)
_WORD_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _build_word_windows_sql(tokens_sql: str, table: str, key: str) -> str:
    """Build SQL with one row per word: its position (``start``), ``n_words`` and a 13-word window (``next``)."""
    return f"""
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next
    FROM (
        SELECT {key}, row_no, len(w) AS n_words, unnest(w) AS word, generate_subscripts(w, 1) AS start
        FROM (SELECT {key}, row_number() OVER () AS row_no, {tokens_sql} AS w FROM {table})
    )"""


NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(next[:4], ' ') AS shingle
    FROM ({_build_word_windows_sql(_WHITESPACE_TOKENS_SQL, "documents", "doc_id")}) WHERE len(next) >= least(n_words, 4)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
       min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reachable GROUP BY doc_id
"""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY length(coalesce(text, '')) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, keep_id = doc_id AS kept, sha256(content) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
"""

CONTAMINATION = f"""
WITH grams AS (
    SELECT item_id, next AS gram
    FROM ({_build_word_windows_sql(_WORD_TOKENS_SQL, "benchmark", "item_id")}) WHERE len(next) = least(n_words, 13)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM ({_build_word_windows_sql(_WORD_TOKENS_SQL, "documents", "doc_id")}), (SELECT DISTINCT len(gram) AS width FROM grams), grams
    WHERE len(next) >= width AND next[:width] = gram
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len({_WORD_TOKENS_SQL}) AS n_words FROM documents) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
