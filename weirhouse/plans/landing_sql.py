"""DuckDB reference queries for the CSV jobs in ``landing``. DuckDB cannot decode Parquet stored in a column."""

from weirhouse.plans.feed_sql import parse_date_sql

_IS_DATA = "NOT (ends_with(file_path, '/') OR ends_with(file_path, '/_SUCCESS'))"
_CSV_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 5)


def _parse_bigint_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def _build_validation_ctes(files_query: str) -> str:
    """Return the ``records`` and ``verdicts`` CTEs for the landed files selected by ``files_query``."""
    return f"""
WITH texts AS (
    SELECT file_path, updated_at, CASE WHEN ends_with(file_path, '.csv') THEN try(decode(file_bytes)) END AS body
    FROM ({files_query}) WHERE {_IS_DATA}
), lines AS (
    SELECT file_path, unnest(parts) AS raw_line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_path, regexp_split_to_array(body, '\\r?\\n') AS parts FROM texts)
), matched AS (
    SELECT *, regexp_full_match(raw_line, '{_CSV_RECORD_PATTERN}') AS is_well_formed,
           regexp_extract(raw_line, '^{_CSV_RECORD_PATTERN}$', ['a', 'b', 'c', 'd', 'e']) AS written
    FROM lines WHERE line_no > 1 AND raw_line <> ''
), fields AS (
    SELECT *, [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
               FOR x IN [written.a, written.b, written.c, written.d, written.e]] AS f
    FROM matched
), records AS (
    SELECT file_path, line_no, raw_line, {_parse_bigint_sql("f[1]")} AS comunicacion_id, {_parse_bigint_sql("f[2]")} AS user_id,
           {parse_date_sql("f[3]")} AS fecha, f[4] AS estado, f[5] AS nota,
           CASE WHEN NOT is_well_formed THEN 'structure'
                WHEN f[1] IS NOT NULL AND comunicacion_id IS NULL THEN 'comunicacion_id'
                WHEN f[2] IS NOT NULL AND user_id IS NULL THEN 'user_id'
                WHEN f[3] IS NOT NULL AND fecha IS NULL THEN 'fecha' END AS reason
    FROM fields
), verdicts AS (
    SELECT file_path, updated_at,
           CASE WHEN NOT ends_with(file_path, '.csv') THEN 'They are not CSV files'
                WHEN body IS NULL THEN 'Error while reading file'
                WHEN bad > 0 THEN 'Schema does not match' END AS message,
           CASE WHEN body IS NOT NULL THEN coalesce(total, 0) END AS n_records,
           CASE WHEN body IS NOT NULL THEN coalesce(bad, 0) END AS n_bad
    FROM texts
    LEFT JOIN (SELECT file_path, count(*) AS total, count(reason) AS bad FROM records GROUP BY ALL) USING (file_path)
)
"""


_FULL_FILE_CTES = _build_validation_ctes("FROM csv_files")

CSV_VALIDATION_RESULTS = (
    _FULL_FILE_CTES + "SELECT file_path, message, n_records, n_bad FROM verdicts"
)

CSV_REPORT = f"""{_FULL_FILE_CTES}
SELECT message, count(*) AS n_files, list(file_path ORDER BY file_path) AS files
FROM verdicts WHERE message IS NOT NULL GROUP BY message ORDER BY message
"""

RECORDS_OF_VALID_FILES = f"""{_FULL_FILE_CTES}
SELECT file_path, comunicacion_id, user_id, fecha, estado, nota
FROM records JOIN verdicts USING (file_path) WHERE message IS NULL
"""

RECORDS_OF_RECENT_VALID_FILES = (
    RECORDS_OF_VALID_FILES + "AND updated_at >= TIMESTAMP '2024-05-25'"
)

GOOD_RECORDS = (
    _FULL_FILE_CTES
    + "SELECT * EXCLUDE (raw_line, reason) FROM records WHERE reason IS NULL"
)

BAD_RECORDS = (
    _FULL_FILE_CTES
    + "SELECT file_path, line_no, raw_line, reason FROM records WHERE reason IS NOT NULL"
)

# Match on hex-encoded content, because the bytes after the first record may not be valid text.
_HEX_LINE = "(?:[^0].|0[^A])*(?:0A)?"
_UP_TO_FIRST_RECORD = f"""
SELECT * REPLACE (unhex(regexp_extract(hex(file_bytes), '^{_HEX_LINE}(?:0D0A|0A)*{_HEX_LINE}')) AS file_bytes)
FROM csv_files WHERE ends_with(file_path, '.csv')
"""

FIRST_RECORD_VALIDATION_RESULTS = f"""{_build_validation_ctes(_UP_TO_FIRST_RECORD)}
SELECT file_path, message, coalesce(n_records > 0, false) AS has_record FROM verdicts
"""

RECENT_FILES_BY_LOCAL_DATE = f"""
SELECT file_format, file_path, string_split(file_path, '/')[-1] AS file_name,
       (updated_at - INTERVAL 5 HOUR)::DATE AS local_date
FROM (SELECT 'csv' AS file_format, * FROM csv_files UNION ALL SELECT 'parquet', * FROM parquet_files)
WHERE {_IS_DATA} AND local_date >= DATE '2024-05-25'
"""
