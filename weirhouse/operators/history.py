"""Compute metrics from the commit history of all tables at once. The history may contain duplicate commits."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from weirhouse.functions.parsing import parse_digits
from weirhouse.functions.times import to_utc_ntz
from weirhouse.operators.groups import join_aggregate, get_latest_per_key
from weirhouse.operators.timelines import Timeline, previous_non_null

# Operations that change a table's files but none of its rows.
MAINTENANCE_OPERATIONS = ("OPTIMIZE", "VACUUM START", "VACUUM END")

LATEST_COMMITS_SCHEMA = """table_id bigint,
    commit struct<committed_at: timestamp_ntz, commit_version: bigint, operation: string, num_rows_updated: bigint,
        num_rows_inserted: bigint, num_output_rows: bigint>,
    deletion struct<committed_at: timestamp_ntz, commit_version: bigint, n_rows: bigint>"""

_COMMIT_ORDER = ["committed_at", "commit_version"]


def normalize_delta_history(delta_history: DataFrame, table_id: int) -> DataFrame:
    """Convert a Delta table's ``DESCRIBE HISTORY`` output to the history schema used in this module."""
    return delta_history.select(
        lit(table_id).cast("bigint").alias("table_id"),
        col("version").alias("commit_version"),
        to_utc_ntz(col("timestamp")).alias("committed_at"),
        "operation",
        col("operationMetrics").alias("operation_metrics"),
    )


def _is(operation: str) -> Column:
    return col("operation") == operation


def _filter_data_commits(history: DataFrame) -> DataFrame:
    return history.where(~col("operation").isin(*MAINTENANCE_OPERATIONS))


def _metric(name: str) -> Column:
    """Parse a commit metric as a number, returning null if it is missing or not a valid count."""
    return parse_digits(col("operation_metrics")[name])


def _metric_or_zero(name: str) -> Column:
    return coalesce(_metric(name), lit(0))


def _commit_metrics() -> list[Column]:
    """Return a commit's row counts: updated and inserted rows for a MERGE, output rows otherwise."""
    return [
        when(_is("MERGE"), _metric("numTargetRowsUpdated")).alias("num_rows_updated"),
        when(_is("MERGE"), _metric("numTargetRowsInserted")).alias("num_rows_inserted"),
        when(~_is("MERGE"), _metric("numOutputRows")).alias("num_output_rows"),
    ]


def _delete_metrics() -> Column:
    """Return a metrics struct for a DELETE commit, even without a valid count, and null for other commits."""
    return when(
        _is("DELETE"), struct(*_COMMIT_ORDER, _metric("numDeletedRows").alias("n_rows"))
    )


def _reported_metrics(deletion: Column) -> list[Column | str]:
    """Return a commit's metrics plus, for non-MERGE commits, the row count of ``deletion`` (0 if there is none)."""
    n_deleted = when(deletion.isNull(), 0).otherwise(deletion["n_rows"])
    num_deleted_rows = when(~_is("MERGE"), n_deleted).alias("num_deleted_rows")
    return [
        "num_rows_updated",
        "num_rows_inserted",
        "num_output_rows",
        num_deleted_rows,
    ]


def newest_commits(history: DataFrame) -> DataFrame:
    """Return each table's latest data ``commit`` and latest ``deletion``, as structs that sort chronologically.

    Both are max aggregates, unaffected by duplicates or arrival order, so ``history`` may be a stream.
    """
    commit = struct(*_COMMIT_ORDER, "operation", *_commit_metrics())
    return (
        _filter_data_commits(history)
        .select("table_id", commit.alias("commit"), _delete_metrics().alias("deletion"))
        .groupBy("table_id")
        .agg(F.max("commit").alias("commit"), F.max("deletion").alias("deletion"))
    )


def get_last_operation_metrics(latest_commits: DataFrame) -> DataFrame:
    """Convert the result of ``newest_commits`` to the per-table metrics reported in a run log entry."""
    return latest_commits.select("table_id", "commit.*", "deletion").select(
        "table_id",
        col("operation").alias("last_operation"),
        "commit_version",
        *_reported_metrics(col("deletion"))
    )


def operation_metrics(history: DataFrame, table_rows: DataFrame) -> DataFrame:
    """Return the metrics of each table's last data operation, along with the table's row count."""
    row_counts = table_rows.groupBy("table_id").agg(count("*").alias("num_rows"))
    metrics = get_last_operation_metrics(newest_commits(history)).drop("commit_version")
    return metrics.join(row_counts, "table_id", "left").fillna(0, "num_rows")


def get_run_entry_counts(
    history: DataFrame, table_rows: DataFrame
) -> dict[str, int | None]:
    """Return the run log counts for a load that has just modified one table, based on its history and rows."""
    metrics = get_last_operation_metrics(newest_commits(history)).first()
    if metrics is None:
        counts = {}
    elif metrics.last_operation == "MERGE":
        counts = {
            "numRowsUpdated": metrics.num_rows_updated,
            "numRowsInserted": metrics.num_rows_inserted,
        }
    else:
        counts = {
            "numOutputRows": metrics.num_output_rows,
            "numDeletedRows": metrics.num_deleted_rows,
        }
    return {**counts, "numRows": table_rows.count()}


def get_metrics_per_commit(history: DataFrame) -> DataFrame:
    """Return the table's metrics as of each data commit."""
    commits = _filter_data_commits(history).select(
        "table_id",
        *_COMMIT_ORDER,
        "operation",
        *_commit_metrics(),
        _delete_metrics().alias("deletion")
    )
    timeline = Timeline.of(commits, ["table_id"], _COMMIT_ORDER).distinct()
    with_previous_deletion = timeline.scan(
        earlier_deletion=previous_non_null(col("deletion"))
    ).rows()
    metrics = _reported_metrics(coalesce("deletion", "earlier_deletion"))
    return with_previous_deletion.select(
        "table_id", "commit_version", "operation", *metrics
    )


def get_latest_metrics(history: DataFrame) -> DataFrame:
    """Return every metric of the latest commit per table and operation, as text and as a number."""
    latest_commits = get_latest_per_key(
        history, ["table_id", "operation"], _COMMIT_ORDER
    )
    metric_value = parse_digits(col("metric_text")).alias("metric_value")
    return latest_commits.select(
        "*", explode("operation_metrics").alias("metric", "metric_text")
    ).select(
        "table_id", "operation", "metric", "commit_version", "metric_text", metric_value
    )


def rank_stalest_tables(
    history: DataFrame, flows: DataFrame, n_tables: int
) -> DataFrame:
    """Rank the ``n_tables`` tables with the oldest last data commit, each with the first flow by name that loads it."""
    table_flows = flows.groupBy("table_id").agg(F.min("entity").alias("entity"))
    latest_commits = newest_commits(history).select(
        "table_id", "commit.committed_at", "commit.operation"
    )
    order = ["committed_at", "table_id"]
    stalest = (
        latest_commits.join(table_flows, "table_id", "left")
        .orderBy(*order)
        .limit(n_tables)
    )
    # The unpartitioned window only processes the rows left after the limit.
    position = row_number().over(Window.orderBy(*order)).alias("position")
    return stalest.select(
        position,
        "table_id",
        "entity",
        col("operation").alias("last_operation"),
        "committed_at",
    )


def compute_daily_write_volume(history: DataFrame) -> DataFrame:
    """Return inserted, updated and deleted row counts per table and day, with a running total of inserts."""

    def get_affected_rows(
        merge_metric: str, operation: str, operation_metric: str
    ) -> Column:
        return (
            when(_is("MERGE"), _metric_or_zero(merge_metric))
            .when(_is(operation), _metric_or_zero(operation_metric))
            .otherwise(0)
        )

    volumes = {
        "rows_inserted": when(
            _is("MERGE"), _metric_or_zero("numTargetRowsInserted")
        ).otherwise(_metric_or_zero("numOutputRows")),
        "rows_updated": get_affected_rows(
            "numTargetRowsUpdated", "UPDATE", "numUpdatedRows"
        ),
        "rows_deleted": get_affected_rows(
            "numTargetRowsDeleted", "DELETE", "numDeletedRows"
        ),
    }
    daily_totals = _sum_by_day(_filter_data_commits(history), "commit_date", volumes)
    # Each table now has one row per day, so window partitions stay small regardless of the commit count.
    cumulative_window = Window.partitionBy("table_id").orderBy("commit_date")
    return daily_totals.withColumn(
        "inserted_to_date", F.sum("rows_inserted").over(cumulative_window)
    )


def compute_daily_rows_committed(history: DataFrame) -> DataFrame:
    """Return the number of rows committed per table and ``load_date``, counted the same way flows count them."""
    rows_merged = _metric_or_zero("numTargetRowsUpdated") + _metric_or_zero(
        "numTargetRowsInserted"
    )
    rows_written = when(_is("MERGE"), rows_merged).otherwise(
        _metric_or_zero("numOutputRows")
    )
    return _sum_by_day(history, "load_date", {"committed_rows": rows_written}).drop(
        "n_commits"
    )


def _sum_by_day(
    history: DataFrame, date_col: str, metrics: Mapping[str, Column]
) -> DataFrame:
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    commits = history.select(
        "table_id",
        "commit_version",
        col("committed_at").cast("date").alias(date_col),
        *metric_cols
    )
    sums = (F.sum(name).alias(name) for name in metrics)
    return (
        commits.distinct()
        .groupBy("table_id", date_col)
        .agg(count("*").alias("n_commits"), *sums)
    )


def get_maintenance_status(history: DataFrame) -> DataFrame:
    """Return each table's last OPTIMIZE and VACUUM, data commits since OPTIMIZE, and whether a VACUUM is unfinished."""

    def get_version(operation: str) -> Column:
        return when(_is(operation), col("commit_version"))

    maintenance = history.groupBy("table_id").agg(
        max_by("committed_at", get_version("OPTIMIZE")).alias("last_optimize_at"),
        max_by("committed_at", get_version("VACUUM END")).alias("last_vacuum_at"),
        max_by(
            _is("VACUUM START"),
            coalesce(get_version("VACUUM START"), get_version("VACUUM END")),
        ).alias("open"),
    )
    compactions = (
        history.where(_is("OPTIMIZE"))
        .groupBy("table_id")
        .agg(F.max("commit_version").alias("compacted"))
    )
    commits_since_optimize = (
        join_aggregate(_filter_data_commits(history), compactions, ["table_id"], "left")
        .where(col("compacted").isNull() | (col("commit_version") > col("compacted")))
        .groupBy("table_id")
        .agg(count_distinct("commit_version").alias("n_commits"))
    )
    return maintenance.join(commits_since_optimize, "table_id", "left").select(
        "table_id",
        "last_optimize_at",
        "last_vacuum_at",
        coalesce("n_commits", lit(0)).alias("n_commits_since"),
        coalesce("open", lit(False)).alias("vacuum_open"),
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, num_rows)`` for separately stored tables, counting them all in a single query."""
    counts = (
        df.agg(lit(name).alias("table_name"), count("*").alias("num_rows"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)
