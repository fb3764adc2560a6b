"""Jobs that merge into or delete from stored tables, or preview changes to them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count_if, lit

from weirhouse.functions.times import timestamp_ntz_literal
from weirhouse.operators.groups import get_latest_per_key
from weirhouse.operators.loads import merge_into
from weirhouse.operators.snapshots import diff_snapshots
from weirhouse.operators.stored_tables import StoredTable
from weirhouse.operators.transforms import filter_rows
from weirhouse.plans.defaults import CUTOVER
from weirhouse.plans.job import Job
from weirhouse.sources.run_log import logged_count_columns
from weirhouse.sources.tables import SCHEMAS, read_table

RETENTION_START = datetime(2024, 4, 1)

MESSAGE_KEY = ["comunicacion_id"]


def open_trusted_messages_table(
    spark: SparkSession, data_dir: str, path: str
) -> StoredTable:
    """Open the table at ``path`` that holds the latest status per message, seeded from ``trusted_messages``."""
    table = StoredTable(
        spark, path, SCHEMAS["trusted_messages"], MESSAGE_KEY, order=["received_at"]
    )
    table.create(read_table(spark, data_dir, "trusted_messages"))
    return table


def merge_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the trusted table, keeping the latest status per message, and return the table.

    Ties on ``received_at`` are resolved in favour of the existing row, then the highest ``record_id``.
    """
    job = Job(spark, data_dir, output_dir)
    table = open_trusted_messages_table(spark, data_dir, job.trusted)
    job.run("messages", [], merge_into(table, tie_break=["record_id"]))
    return table.read()


def merge_run_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Merge the feed in two batches split at ``cutover``, replay the second, and return each merge's logged counts.

    The replay demonstrates that the merge is idempotent.
    """
    job = Job(spark, data_dir, output_dir)
    merge = merge_into(
        open_trusted_messages_table(spark, data_dir, job.trusted),
        tie_break=["record_id"],
    )
    before_cutover = col("received_at") < timestamp_ntz_literal(cutover)
    run_ids = [
        job.run("messages", [filter_rows(condition)], merge)
        for condition in (before_cutover, ~before_cutover, ~before_cutover)
    ]

    merge_no = array_position(lit(run_ids), col("run_id")).cast("int").alias("merge_no")
    run_log_df = job.log.read().where(col("run_id").isin(run_ids))
    return run_log_df.select(
        merge_no, *logged_count_columns("numRowsUpdated", "numRowsInserted", "numRows")
    )


def delete_expired_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_start: datetime = RETENTION_START,
) -> DataFrame:
    """Delete rows loaded before ``retention_start`` from a copy of ``table_rows`` and return counts per table."""
    table = StoredTable(
        spark, Job(spark, data_dir, output_dir).trusted, SCHEMAS["table_rows"]
    )
    table.create(read_table(spark, data_dir, "table_rows"))
    before_df = table.read().select("table_id", lit(False).alias("is_left"))
    table.delete(col("loaded_at") < timestamp_ntz_literal(retention_start))
    combined_df = before_df.union(table.read().select("table_id", lit(True)))
    n_before = count_if(~col("is_left"))
    n_after = count_if("is_left")
    return combined_df.groupBy("table_id").agg(
        (n_before - n_after).alias("num_deleted_rows"), n_after.alias("num_rows")
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the trusted table against the feed's latest record per message to preview the effect of an overwrite."""
    feed_df = (
        read_table(spark, data_dir, "messages")
        .drop("canal", "detalle")
        .dropna(subset=MESSAGE_KEY)
    )
    latest_df = get_latest_per_key(feed_df, MESSAGE_KEY, ["received_at", "record_id"])
    trusted_df = read_table(spark, data_dir, "trusted_messages")
    return diff_snapshots(
        trusted_df, latest_df, MESSAGE_KEY, compared=["user_id", "fecha", "estado"]
    )
