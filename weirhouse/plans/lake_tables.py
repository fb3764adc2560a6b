"""Jobs that report on the commit history, row counts and schemas of data lake tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirhouse.operators import history, schema_reports
from weirhouse.session import spread
from weirhouse.sources.tables import read_table, read_tables

COUNTED_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "events")


def table_operation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's latest data operation metrics and row count, as reported in the run log."""
    return history.operation_metrics(
        *read_tables(spark, data_dir, "table_history", "table_rows")
    )


def commit_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operation metrics as of each historical commit, for backfilling the run log."""
    return history.get_metrics_per_commit(read_table(spark, data_dir, "table_history"))


def latest_metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each metric per table and operation type."""
    return history.get_latest_metrics(read_table(spark, data_dir, "table_history"))


def stalest_tables(
    spark: SparkSession, data_dir: str, n_tables: int = 100
) -> DataFrame:
    """Rank the stalest tables by time since their last data change, with the flow responsible for loading each."""
    return history.rank_stalest_tables(
        *read_tables(spark, data_dir, "table_history", "flows"), n_tables
    )


def table_write_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inserted, updated and deleted row counts per table and day, with a running total of inserts."""
    return history.compute_daily_write_volume(
        read_table(spark, data_dir, "table_history")
    )


def table_maintenance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how overdue each table is for compaction, and whether a vacuum started but never completed."""
    return history.get_maintenance_status(read_table(spark, data_dir, "table_history"))


def table_row_counts(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] = COUNTED_TABLES
) -> DataFrame:
    """Return the exact row count of each table. No columns are read, so the counts come from the file footers."""
    return history.count_table_rows(
        {name: read_table(spark, data_dir, name, StructType()) for name in table_names}
    )


def schema_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each table's current schema into a searchable catalog of dotted field paths."""
    return schema_reports.build_field_catalog(
        spread(read_table(spark, data_dir, "table_schemas"))
    )


def required_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field mismatches between each flow's required schema and its table, to catch them before a load fails."""
    return schema_reports.find_schema_mismatches(
        *map(spread, read_tables(spark, data_dir, "flows", "table_schemas"))
    )


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the added fields, dropped fields and type changes between consecutive schema versions of each table."""
    return schema_reports.diff_schema_versions(
        spread(read_table(spark, data_dir, "table_schemas"))
    )
