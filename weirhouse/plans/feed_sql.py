"""DuckDB reference queries for the jobs in ``feed``."""


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a yyyy-MM-dd date, or null if it is invalid."""
    is_valid_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid_format} THEN TRY_CAST({expr} AS DATE) END"


def parse_digits_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as an integer of 1 to 18 digits, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN TRY_CAST({expr} AS BIGINT) END"


PROJECTED_MESSAGES = "SELECT comunicacion_id, user_id, fecha, estado FROM messages"

MESSAGES_WITH_DESCRIPTION = (
    f"SELECT *, 'Holis' AS descripcion FROM ({PROJECTED_MESSAGES})"
)

MESSAGES_WITH_INGESTION_TIME = f"SELECT *, TIMESTAMP '2024-05-31' AS fecha_ingreso FROM ({MESSAGES_WITH_DESCRIPTION})"

MESSAGES_BY_STRATEGY = """
SELECT record_id, canal, comunicacion_id, user_id, fecha, estado,
       CASE WHEN canal IN ('sms', 'correo') THEN 'Holis' END AS descripcion,
       CASE WHEN canal = 'correo' THEN TIMESTAMP '2024-05-31' END AS fecha_ingreso,
       CASE WHEN canal IN ('sms', 'correo', 'push') THEN NULL
            ELSE 'No strategy found for entity: ' || coalesce(canal, '') END AS error
FROM messages
"""

RESHAPED_MESSAGES = """
SELECT comunicacion_id, user_id, fecha, estado, NULL::DATE AS fecha_actualizacion, NULL::VARCHAR AS descripcion
FROM messages WHERE received_at < TIMESTAMP '2024-05-01'
UNION ALL
SELECT comunicacion_id, NULL, fecha, estado, DATE '2024-05-31', 'Prueba'
FROM messages WHERE received_at >= TIMESTAMP '2024-05-01'
"""

_PARSED_RECORDS = f"""
SELECT DISTINCT record_id, {parse_digits_sql("trim(comunicacion_id, ' ')")} AS comunicacion_id,
       {parse_digits_sql("trim(user_id, ' ')")} AS user_id, {parse_date_sql("trim(fecha, ' ')")} AS fecha, estado, received_at
FROM messages
"""
_IS_ACCEPTED = (
    "(comunicacion_id IS NOT NULL AND user_id IS NOT NULL AND fecha IS NOT NULL)"
)

TYPED_RECORDS = f"SELECT * FROM ({_PARSED_RECORDS}) WHERE {_IS_ACCEPTED}"

LOAD_COUNTS = f"""
SELECT (SELECT count(*) FROM messages) AS rows_read,
       (SELECT count(*) FROM messages) - count(*) AS rows_repeated,
       count(*) FILTER (NOT {_IS_ACCEPTED}) AS rows_rejected,
       count(*) FILTER ({_IS_ACCEPTED}) AS rows_written,
       count(*) - count(comunicacion_id) AS bad_comunicacion_id,
       count(*) - count(user_id) AS bad_user_id,
       count(*) - count(fecha) AS bad_fecha
FROM ({_PARSED_RECORDS})
"""

REFRESHED_SUMMARY = f"""
WITH dated AS (SELECT * REPLACE ({parse_date_sql("fecha")} AS fecha) FROM messages)
SELECT fecha, estado, count(DISTINCT record_id) AS n_records, count(DISTINCT user_id) AS n_users,
       max(max(received_at)) OVER (PARTITION BY fecha) >= TIMESTAMP '2024-05-25' AS refreshed
FROM dated WHERE fecha IS NOT NULL GROUP BY fecha, estado
"""

STATUS_PERIODS = """
WITH records AS (
    SELECT DISTINCT record_id, comunicacion_id, estado, received_at FROM messages WHERE comunicacion_id IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY comunicacion_id ORDER BY received_at, record_id) AS n,
           n - row_number() OVER (PARTITION BY comunicacion_id, estado ORDER BY received_at, record_id) AS island
    FROM records
), periods AS (
    SELECT comunicacion_id, estado, min(n) AS n, min(received_at) AS valid_from, count(*) AS n_records
    FROM numbered GROUP BY comunicacion_id, estado, island
)
SELECT comunicacion_id, (row_number() OVER in_order)::INTEGER AS version_no, estado, valid_from,
       lead(valid_from) OVER in_order AS valid_to, n_records
FROM periods WINDOW in_order AS (PARTITION BY comunicacion_id ORDER BY n)
"""
