"""DuckDB reference queries for the table history jobs in ``lake_tables``."""

from weirhouse.plans.feed_sql import parse_digits_sql


def metric(name: str) -> str:
    """Return a SQL expression that parses a commit metric as a number, or null if it is missing or invalid."""
    return parse_digits_sql(f"operation_metrics['{name}']")


COMMITS_CTE = f"""
WITH commits AS (
    SELECT DISTINCT ON (table_id, commit_version) *,
           operation NOT IN ('OPTIMIZE', 'VACUUM START', 'VACUUM END') AS is_data, operation = 'MERGE' AS is_merge,
           {metric("numTargetRowsUpdated")} AS merge_updated, {metric("numTargetRowsInserted")} AS merge_inserted,
           {metric("numTargetRowsDeleted")} AS merge_deleted, {metric("numOutputRows")} AS written,
           {metric("numUpdatedRows")} AS updated, {metric("numDeletedRows")} AS deleted
    FROM table_history
)
"""

_REPORTED_METRICS_CTE = f"""{COMMITS_CTE}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_id ORDER BY committed_at, commit_version) AS n,
           n = count(*) OVER (PARTITION BY table_id) AS is_last
    FROM commits WHERE is_data
), reported AS (
    SELECT c.table_id, c.commit_version, c.operation, c.committed_at, c.is_last,
           CASE WHEN c.is_merge THEN c.merge_updated END AS num_rows_updated,
           CASE WHEN c.is_merge THEN c.merge_inserted END AS num_rows_inserted,
           CASE WHEN NOT c.is_merge THEN c.written END AS num_output_rows,
           CASE WHEN c.is_merge THEN NULL WHEN d.n IS NULL THEN 0 ELSE d.deleted END AS num_deleted_rows
    FROM numbered c ASOF LEFT JOIN (FROM numbered WHERE operation = 'DELETE') d
      ON c.table_id = d.table_id AND c.n >= d.n
)
"""
_METRIC_COLUMNS = (
    "num_rows_updated, num_rows_inserted, num_output_rows, num_deleted_rows"
)

METRICS_PER_COMMIT = (
    _REPORTED_METRICS_CTE
    + f"SELECT table_id, commit_version, operation, {_METRIC_COLUMNS} FROM reported"
)

LAST_OPERATIONS = f"""{_REPORTED_METRICS_CTE}
SELECT table_id, operation AS last_operation, commit_version, {_METRIC_COLUMNS} FROM reported WHERE is_last
"""

LAST_OPERATIONS_WITH_SIZES = f"""
SELECT * EXCLUDE (commit_version), (SELECT count(*) FROM table_rows r WHERE r.table_id = o.table_id) AS num_rows
FROM ({LAST_OPERATIONS}) o
"""

STALEST_TABLES = f"""{_REPORTED_METRICS_CTE}
SELECT (row_number() OVER (ORDER BY committed_at, table_id))::INTEGER AS position, table_id,
       (SELECT min(entity) FROM flows f WHERE f.table_id = r.table_id) AS entity,
       operation AS last_operation, committed_at
FROM reported r WHERE is_last ORDER BY committed_at, table_id LIMIT 100
"""

LATEST_METRICS = f"""
WITH newest AS (
    FROM table_history
    QUALIFY row_number() OVER (PARTITION BY table_id, operation ORDER BY committed_at DESC, commit_version DESC) = 1
)
SELECT *, {parse_digits_sql("metric_text")} AS metric_value
FROM (SELECT table_id, operation, unnest(map_keys(operation_metrics)) AS metric, commit_version,
             unnest(map_values(operation_metrics)) AS metric_text FROM newest)
"""

DAILY_WRITE_VOLUME = f"""{COMMITS_CTE}, days AS (
    SELECT table_id, committed_at::DATE AS commit_date, count(*) AS n_commits,
           coalesce(sum(CASE WHEN is_merge THEN merge_inserted ELSE written END), 0)::BIGINT AS rows_inserted,
           coalesce(sum(CASE operation WHEN 'MERGE' THEN merge_updated WHEN 'UPDATE' THEN updated END), 0)::BIGINT
               AS rows_updated,
           coalesce(sum(CASE operation WHEN 'MERGE' THEN merge_deleted WHEN 'DELETE' THEN deleted END), 0)::BIGINT
               AS rows_deleted
    FROM commits WHERE is_data GROUP BY ALL
)
SELECT *, (sum(rows_inserted) OVER (PARTITION BY table_id ORDER BY commit_date))::BIGINT AS inserted_to_date FROM days
"""

MAINTENANCE_STATUS = f"""{COMMITS_CTE}, seen AS (
    SELECT *, count(*) FILTER (operation = 'OPTIMIZE') OVER later AS later_compactions,
           count(*) FILTER (operation = 'VACUUM END') OVER later AS later_ends
    FROM commits
    WINDOW later AS (PARTITION BY table_id ORDER BY commit_version ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT table_id, max(committed_at) FILTER (operation = 'OPTIMIZE' AND later_compactions = 0) AS last_optimize_at,
       max(committed_at) FILTER (operation = 'VACUUM END' AND later_ends = 0) AS last_vacuum_at,
       count(*) FILTER (is_data AND later_compactions = 0) AS n_commits_since,
       bool_or(operation = 'VACUUM START' AND later_ends = 0) AS vacuum_open
FROM seen GROUP BY table_id
"""

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS num_rows FROM {name}"
    for name in ("customer", "supplier", "part", "orders", "lineitem", "events")
)
