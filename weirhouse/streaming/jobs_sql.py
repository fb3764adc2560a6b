"""DuckDB SQL reference queries for the streaming jobs that have no batch equivalent."""

from weirhouse.plans.runs_sql import ENTRIES_CTE

DISTINCT_RECORDS = "SELECT DISTINCT record_id, comunicacion_id, user_id, fecha, estado, received_at FROM messages"

HOURLY_FAILURES = f"""{ENTRIES_CTE}
SELECT date_trunc('hour', finished_at) AS hour_start, count(*) AS n_runs, count(*) FILTER (failed) AS n_failed,
       count(DISTINCT entity) FILTER (failed) AS n_failed_flows
FROM entries GROUP BY ALL
"""
