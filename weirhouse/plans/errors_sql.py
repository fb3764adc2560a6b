"""DuckDB reference queries for the jobs in ``errors``."""


def strict_json(expr: str) -> str:
    """Return SQL that parses ``expr`` as strict JSON, or null. DuckDB alone accepts NaN, Infinity and trailing commas."""
    without_strings = rf"""regexp_replace({expr}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i)nan|inf|,\s*[}}\]]')"
    return (
        f"CASE WHEN json_valid({expr}) AND NOT {is_nonstandard} THEN {expr}::JSON END"
    )


def string_member(value: str, name: str) -> str:
    """Return SQL that extracts field ``name`` from a JSON object, or null if the field is not a string."""
    return f"CASE WHEN json_type({value}, '$.{name}') = 'VARCHAR' THEN json_extract_string({value}, '$.{name}') END"


# DuckDB lowercases per character, so apply Unicode's special casing for dotted I and final sigma explicitly.
_LOWERCASE_BODY = r"lower(regexp_replace(replace(body, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"

READER_ERROR_REASONS = f"""
WITH texts AS (
    SELECT DISTINCT error_id, coalesce(error_text, '') AS body, {_LOWERCASE_BODY} AS lowered
    FROM raised_errors WHERE NOT is_captured
)
SELECT error_id,
       CASE WHEN contains(lowered, 'is not a parquet file') THEN 'They are not Parquet files'
            WHEN contains(lowered, 'unable to infer schema for parquet. it must be specified manually.')
            THEN 'Error while reading file'
            ELSE 'Unknown error: ' || lowered END AS parquet_message,
       CASE WHEN contains(body, 'cannot be cast to') THEN 'Schema does not match'
            ELSE 'Error while reading file' END AS csv_message
FROM texts
"""

PARSED_ERRORS = f"""
WITH texts AS (
    SELECT DISTINCT error_id, error_text, {strict_json("error_text")} AS parsed,
           coalesce(json_type(parsed) = 'OBJECT', false) AS is_json
    FROM raised_errors
), members AS (
    SELECT error_id, m.key, last(CASE WHEN m.type = 'VARCHAR' THEN m.value ->> '$' END ORDER BY m.id) AS body
    FROM texts, json_each(parsed) m WHERE is_json GROUP BY ALL
)
SELECT error_id, is_json, max(body) FILTER (key = 'message') AS message, max(body) FILTER (key = 'source') AS source,
       CASE WHEN is_json THEN max(body) FILTER (key = 'error') ELSE error_text END AS error
FROM texts LEFT JOIN members USING (error_id) GROUP BY error_id, is_json, error_text
"""

ROOT_CAUSES = """
WITH RECURSIVE links AS (SELECT DISTINCT error_id, cause_id, error_text FROM raised_errors), trees AS (
    SELECT error_id, error_id AS root_id, error_text AS root_text, 0 AS depth, cause_id IS NOT NULL AS cause_lost
    FROM links WHERE cause_id IS NULL OR cause_id NOT IN (SELECT error_id FROM links)
    UNION ALL
    SELECT l.error_id, root_id, root_text, depth + 1, cause_lost FROM trees t JOIN links l ON l.cause_id = t.error_id
)
SELECT error_id, root_id, root_text, depth, cause_lost,
       nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS n_in_tree
FROM links LEFT JOIN trees USING (error_id)
"""
