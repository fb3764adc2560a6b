"""DuckDB reference queries for the jobs in ``runs``."""

from weirhouse.plans.errors_sql import strict_json, string_member
from weirhouse.plans.lake_tables_sql import COMMITS_CTE

ENTRIES_CTE = """
WITH RECURSIVE entries AS (
    SELECT DISTINCT ON (run_id, entity) *,
           coalesce(errors['PipelineExecution'], 'No errors') AS execution_error,
           execution_error <> 'No errors' AS failed,
           coalesce(errors['dataProcessing'], errors['DataProcessing'], 'No errors') AS data_error
    FROM run_log
)
"""

FLAT_REPORT = f"""{ENTRIES_CTE}
SELECT run_id, entity, (row_number() OVER (PARTITION BY run_id ORDER BY finished_at, entity))::INTEGER AS position,
       strftime(finished_at, '%Y-%m-%d %H:%M:%S') AS logged_at, data_error, execution_error,
       coalesce(batch_id, 0) AS batch_id, coalesce(duration_s, 0) AS duration_s,
       operation_metrics['rowsRead'] AS rows_read, operation_metrics['rowsWritten'] AS rows_written
FROM entries
"""

DAILY_HEALTH = f"""{ENTRIES_CTE}
SELECT entity, finished_at::DATE AS run_date, count(*) AS n_runs, count(*) FILTER (failed) AS n_failed,
       count(*) FILTER (errors['dataProcessing'] <> 'No errors' OR errors['DataProcessing'] <> 'No errors')
           AS n_with_bad_files,
       coalesce(sum(operation_metrics['rowsWritten']), 0)::BIGINT AS rows_written,
       avg(duration_s) FILTER (NOT failed AND isfinite(duration_s)) AS mean_duration_s
FROM entries GROUP BY ALL
"""

OUTAGES = f"""{ENTRIES_CTE}, counted AS (
    SELECT *, count(*) FILTER (NOT failed) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS outage
    FROM entries WINDOW in_order AS (PARTITION BY entity ORDER BY finished_at, run_id)
)
SELECT entity, first(run_id ORDER BY finished_at, run_id) AS first_run_id, min(finished_at) AS first_failed_at,
       max(finished_at) FILTER (failed) AS last_failed_at, count(*) FILTER (failed) AS n_failed,
       max(finished_at) FILTER (NOT failed) AS recovered_at
FROM counted GROUP BY entity, outage HAVING n_failed > 0
"""

REJECTED_FILE_SUMMARY = f"""{ENTRIES_CTE}, sections AS (
    SELECT run_id, entity, finished_at, unnest(json_extract(report, '$[*]')) AS section
    FROM (SELECT *, {strict_json("data_error")} AS report FROM entries) WHERE json_type(report) = 'ARRAY'
), complete AS (
    FROM sections
    QUALIFY bool_and(coalesce(json_type(section, '$.message') = 'VARCHAR' AND json_type(section, '$.files') = 'ARRAY'
                              AND list_has_all(['VARCHAR'], json_type(section, '$.files[*]')), false))
            OVER (PARTITION BY run_id, entity)
)
SELECT entity, file_path, section ->> '$.message' AS message, count(DISTINCT run_id) AS n_runs,
       min(finished_at) AS first_reported_at, max(finished_at) AS last_reported_at
FROM (SELECT *, unnest(section ->> '$.files[*]') AS file_path FROM complete) GROUP BY ALL
"""

FAILURE_CAUSES = f"""{ENTRIES_CTE}, failures AS (
    SELECT run_id, entity, execution_error, {strict_json("execution_error")} AS outermost FROM entries WHERE failed
), levels AS (
    SELECT run_id, entity, 1 AS n_levels, outermost AS nested FROM failures WHERE json_type(outermost) = 'OBJECT'
    UNION ALL
    SELECT run_id, entity, n_levels + 1, json_extract(nested, '$.original_error')
    FROM levels WHERE json_type(nested, '$.original_error') = 'OBJECT'
), innermost AS (
    SELECT *, {string_member("outermost", "message")} AS message FROM failures LEFT JOIN levels USING (run_id, entity)
    QUALIFY row_number() OVER (PARTITION BY run_id, entity ORDER BY n_levels DESC) = 1
)
SELECT run_id, entity,
       CASE WHEN ends_with(message, 'Error while starting the data write') THEN 'stream'
            ELSE nullif(regexp_extract(message, 'Error during (extract|transform|load) stage$', 1), '')
       END AS failed_stage,
       coalesce(n_levels, 0) AS n_levels,
       CASE WHEN nested IS NULL THEN execution_error
            ELSE coalesce({string_member("nested", "original_error")}, {string_member("nested", "error")})
       END AS root_error
FROM innermost
"""

BATCH_ID_REGRESSIONS = f"""{ENTRIES_CTE}
SELECT entity, run_id, batch_id, lag(batch_id) OVER in_order AS previous_batch_id,
       CASE WHEN batch_id = previous_batch_id THEN 'replay' ELSE 'reset' END AS finding,
       lag(failed) OVER in_order AS after_failure
FROM entries WHERE batch_id IS NOT NULL AND entity IN (SELECT entity FROM flows WHERE is_stream)
WINDOW in_order AS (PARTITION BY entity ORDER BY finished_at, run_id)
QUALIFY batch_id <= previous_batch_id
"""

ROW_COUNT_MISMATCHES = f"""{ENTRIES_CTE}, both_sides AS (
    SELECT entity, finished_at::DATE AS load_date,
           coalesce(operation_metrics['rowsWritten'], 0) AS by_log, 0 AS by_table
    FROM entries JOIN flows USING (entity)
    UNION ALL
    SELECT entity, committed_at::DATE, 0,
           CASE WHEN is_merge THEN coalesce(merge_updated, 0) + coalesce(merge_inserted, 0)
                ELSE coalesce(written, 0) END
    FROM ({COMMITS_CTE} FROM commits) JOIN flows USING (table_id)
)
SELECT entity, load_date, sum(by_log)::BIGINT AS logged_rows, sum(by_table)::BIGINT AS committed_rows,
       logged_rows - committed_rows AS difference
FROM both_sides GROUP BY entity, load_date HAVING difference <> 0
"""

FLOWS_TO_RERUN = f"""{ENTRIES_CTE}, routes AS (
    SELECT entity, trusted_path, [entity] AS visited FROM flows
    WHERE entity IN (SELECT entity FROM entries GROUP BY entity HAVING last(failed ORDER BY finished_at, run_id))
    UNION ALL
    SELECT f.entity, f.trusted_path, list_append(visited, f.entity)
    FROM routes r JOIN flows f ON f.raw_path = r.trusted_path WHERE NOT list_contains(visited, f.entity)
)
SELECT entity, (len(visited) - 1)::INTEGER AS distance, visited[1] AS cause_entity
FROM routes QUALIFY row_number() OVER (PARTITION BY entity ORDER BY distance, cause_entity) = 1
"""
