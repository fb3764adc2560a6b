"""Predefined streaming jobs for the tables of a messaging data lake.

Each job processes the available data and then stops. When rerun with the same ``output_dir``, it resumes from its
checkpoint and processes only new files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, unix_date
from pyspark.sql.types import StructType

from weirhouse.functions.errors import execution_error
from weirhouse.functions.times import truncate_to_month
from weirhouse.operators import history, run_reports
from weirhouse.operators.loads import merge_into, write_to
from weirhouse.operators.stored_tables import StoredTable
from weirhouse.operators.transforms import add_constant
from weirhouse.plans.changes import MESSAGE_KEY
from weirhouse.plans.defaults import (
    LANDED_CSV,
    LANDED_PARQUET,
    MESSAGE_SCHEMA,
    RECORD_SCHEMA,
    RUN_TIME,
)
from weirhouse.plans.feed import (
    SCHEMA_WITH_DESCRIPTION,
    SCHEMA_WITH_INGESTION_TIME,
    add_description,
    build_feed_transforms,
)
from weirhouse.plans.job import Job
from weirhouse.sources.landed import loaded_schema
from weirhouse.sources.run_log import Outcome, logged_count_columns
from weirhouse.sources.tables import read_table
from weirhouse.streaming import loads
from weirhouse.streaming.loads import MicroBatch, SeenRows, foreach_batch


def stream_etl_micro_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each feed micro-batch to the trusted table with a description and batch ID; return the table."""
    job = Job(spark, data_dir, output_dir)

    def enrich_and_append(batch: MicroBatch) -> Outcome:
        enriched_df = add_description(batch.rows).withColumn(
            "batch_id", lit(batch.batch_id).cast("bigint")
        )
        return write_to(batch.folder(job.trusted))(enriched_df)

    job.run_stream(
        "messages", [], foreach_batch(enrich_and_append, job.checkpoint), MESSAGE_SCHEMA
    )
    return job.read(
        job.trusted, StructType([*SCHEMA_WITH_DESCRIPTION]).add("batch_id", "long")
    )


def stream_etl_chained(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Stream the feed through the same transforms as the batch load; return the trusted table."""
    job = Job(spark, data_dir, output_dir)
    job.run_stream(
        "messages",
        build_feed_transforms(run_time),
        loads.append_stream(job.trusted, job.checkpoint),
        MESSAGE_SCHEMA,
    )
    return job.read(job.trusted, SCHEMA_WITH_INGESTION_TIME)


def load_new_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str, load_run: int
) -> DataFrame:
    """Run one scheduled incremental load: append unprocessed feed files, tagging their rows with ``load_run``.

    Returns the trusted table.
    """
    job = Job(spark, data_dir, output_dir)
    source_schema = StructType([RECORD_SCHEMA["record_id"], *MESSAGE_SCHEMA])
    load = loads.append_stream(job.trusted, job.checkpoint)
    job.run_stream(
        "messages", [add_constant("load_run", load_run)], load, source_schema
    )
    return job.read(
        job.trusted, StructType([*source_schema]).add("load_run", "integer")
    )


def load_delivery_with_entry(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Append all new feed data as a single micro-batch, rejecting rows with a null message ID.

    Returns the run log, which has exactly one entry for each micro-batch so far, even after a replay.
    """
    job = Job(spark, data_dir, output_dir)
    append_handler = loads.append_batch(
        job.trusted,
        accept=col("comunicacion_id").isNotNull(),
        labels={"delivery_month": truncate_to_month(F.min("received_at"))},
    )
    load = foreach_batch(
        loads.with_run_log(append_handler, job.batch_log, "messages"), job.checkpoint
    )
    job.run_stream("messages", [], load, batch_bytes=None)
    return job.batch_log.read().select(
        "entity",
        "batch_id",
        col("labels")["delivery_month"].cast("date").alias("delivery_month"),
        *logged_count_columns("rowsRead", "rowsWritten", "rowsRejected"),
        execution_error(col("errors")).alias("execution_error"),
        "duration_s",
    )


def stream_dedup_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed, deduplicating by record ID no matter how late duplicates arrive; return the trusted table."""
    job = Job(spark, data_dir, output_dir)
    append_handler = loads.append_deduplicated(
        job.trusted, ["record_id"], position=col("record_id")
    )
    job.run_stream(
        "messages", [], foreach_batch(append_handler, job.checkpoint), RECORD_SCHEMA
    )
    return job.read(job.trusted, RECORD_SCHEMA)


def stream_merge_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each feed micro-batch into the trusted table and record it in the run log; return the table.

    The table stores each row's source record ID, so timestamp ties are broken consistently within and across
    micro-batches: rows from the initial load take precedence, followed by the highest record ID.
    """
    job = Job(spark, data_dir, output_dir)
    schema = StructType([*RECORD_SCHEMA]).add("is_initial", "boolean")
    table = StoredTable(
        spark,
        job.trusted,
        schema,
        MESSAGE_KEY,
        order=["received_at", "is_initial", "record_id"],
    )
    initial_df = read_table(spark, data_dir, "trusted_messages")
    table.create(
        initial_df.withColumns({"record_id": lit(None), "is_initial": lit(True)})
    )

    merge_handler = loads.with_run_log(
        loads.merge_batch(table), job.batch_log, "messages"
    )
    job.run_stream(
        "messages",
        [add_constant("is_initial", False)],
        foreach_batch(merge_handler, job.checkpoint),
        RECORD_SCHEMA,
    )
    return table.read().select(*initial_df.columns)


def stream_csv_validated_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming CSV files, quarantine invalid ones and append valid ones; return the loaded records."""
    job = Job(spark, data_dir, output_dir)
    ingest_handler = loads.ingest_batch(LANDED_CSV, job.quarantine, job.trusted)
    job.run_stream("csv_files", [], foreach_batch(ingest_handler, job.checkpoint))
    return job.read(job.trusted, loaded_schema(LANDED_CSV))


def stream_parquet_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming Parquet files and quarantine invalid ones; return the accumulated validation results."""
    job = Job(spark, data_dir, output_dir)
    validation_handler = loads.validate_batch(
        LANDED_PARQUET, job.quarantine, job.verdicts
    )
    job.run_stream(
        "parquet_files", [], foreach_batch(validation_handler, job.checkpoint)
    )
    return job.read(job.verdicts, "file_path string, message string")


def stream_table_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the metrics of each table's latest operation as commits arrive; return the metrics.

    The streaming state holds one row per table, and each micro-batch writes only the rows that changed.
    """
    job = Job(spark, data_dir, output_dir)
    table = StoredTable(
        spark,
        job.report,
        history.LATEST_COMMITS_SCHEMA,
        ["table_id"],
        order=["commit", "deletion"],
    )
    load = foreach_batch(loads.merge_batch(table), job.checkpoint, output_mode="update")
    job.run_stream("table_history", [history.newest_commits], load)
    return history.get_last_operation_metrics(table.read())


def stream_run_failures_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update hourly counts of runs, failed runs and failed flows as run log entries arrive; return the counts.

    Entries can be duplicated or arrive arbitrarily late, so no watermark is used. Instead, a narrow projection of each
    entry is persisted, and the hours affected by a micro-batch are recomputed from that state.
    """
    job = Job(spark, data_dir, output_dir)
    epoch_hour = unix_date(col("hour_start").cast("date")) * 24 + hour("hour_start")
    state = SeenRows(
        job.trusted, ["hour_start", "run_id", "entity"], epoch_hour, shelf_size=7 * 24
    )
    # An hour's run count never decreases, so the row with the higher count is the more recent one.
    table = StoredTable(
        spark,
        job.report,
        run_reports.HOURLY_FAILURES_SCHEMA,
        ["hour_start"],
        order=["n_runs"],
    )

    def update_hourly_counts(batch: MicroBatch) -> Outcome:
        state.add(batch, state.new_in(batch))
        return merge_into(table, replay_key=batch.key)(
            run_reports.count_hourly_failures(state.near(batch.rows))
        )

    job.run_stream(
        "run_log",
        [run_reports.entries_by_hour],
        foreach_batch(update_hourly_counts, job.checkpoint),
    )
    return table.read()
