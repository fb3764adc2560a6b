"""DuckDB reference queries for the jobs in ``changes``."""

MERGED_MESSAGES = """
SELECT comunicacion_id, user_id, fecha, estado, received_at
FROM (SELECT *, true AS is_stored FROM trusted_messages
      UNION ALL BY NAME
      SELECT *, false AS is_stored FROM messages WHERE comunicacion_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY comunicacion_id ORDER BY received_at DESC, is_stored DESC, record_id DESC) = 1
"""

MERGE_COUNTS = """
WITH times AS (
    SELECT max(received_at) FILTER (is_stored) AS held,
           max(received_at) FILTER (NOT is_stored AND received_at < TIMESTAMP '2024-05-01') AS early,
           max(received_at) FILTER (NOT is_stored AND received_at >= TIMESTAMP '2024-05-01') AS late
    FROM (SELECT comunicacion_id, received_at, true AS is_stored FROM trusted_messages
          UNION ALL
          SELECT comunicacion_id, received_at, false FROM messages WHERE comunicacion_id IS NOT NULL)
    GROUP BY comunicacion_id
)
SELECT 1 AS merge_no, count(*) FILTER (early > held) AS num_rows_updated,
       count(early) FILTER (held IS NULL) AS num_rows_inserted, count(coalesce(held, early)) AS num_rows
FROM times
UNION ALL
SELECT 2, count(*) FILTER (late > greatest(held, early)), count(*) - count(coalesce(held, early)), count(*) FROM times
UNION ALL
SELECT 3, 0, 0, count(*) FROM times
"""

RETENTION_COUNTS = """
SELECT table_id, count(*) FILTER (loaded_at < TIMESTAMP '2024-04-01') AS num_deleted_rows,
       count(*) FILTER (loaded_at IS NULL OR loaded_at >= TIMESTAMP '2024-04-01') AS num_rows
FROM table_rows GROUP BY table_id
"""

CHANGED_MESSAGES = """
WITH fresh AS (
    SELECT * FROM messages WHERE comunicacion_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY comunicacion_id ORDER BY received_at DESC, record_id DESC) = 1
), common AS (
    SELECT comunicacion_id,
           concat_ws(', ', CASE WHEN f.estado IS DISTINCT FROM t.estado THEN 'estado' END,
                           CASE WHEN f.fecha IS DISTINCT FROM t.fecha THEN 'fecha' END,
                           CASE WHEN f.user_id IS DISTINCT FROM t.user_id THEN 'user_id' END) AS changed_columns
    FROM fresh f JOIN trusted_messages t USING (comunicacion_id)
)
SELECT comunicacion_id, 'updated' AS change, changed_columns FROM common WHERE changed_columns <> ''
UNION ALL SELECT comunicacion_id, 'inserted', NULL FROM fresh ANTI JOIN trusted_messages USING (comunicacion_id)
UNION ALL SELECT comunicacion_id, 'deleted', NULL FROM trusted_messages ANTI JOIN fresh USING (comunicacion_id)
"""
