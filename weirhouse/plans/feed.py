"""Batch jobs that load the raw message feed into the trusted layer."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, trim
from pyspark.sql.types import StructType

from weirhouse.functions.parsing import parse_date, parse_digits
from weirhouse.functions.times import (
    timestamp_ntz_literal,
    look_back_start,
    truncate_to_month,
)
from weirhouse.operators.flows import Transform
from weirhouse.operators.loads import StrategyLoad, TypedLoad, write_to
from weirhouse.operators.profiles import profile_text_columns
from weirhouse.operators.snapshots import DailySummary, validity_periods
from weirhouse.operators.transforms import (
    add_constant,
    add_ingestion_time,
    drop_columns,
    select_columns,
    filter_rows,
)
from weirhouse.plans.defaults import (
    CUTOVER,
    DAYS_BACK,
    DESCRIPTION,
    MESSAGE_SCHEMA,
    RECORD_SCHEMA,
    RUN_TIME,
    TODAY,
)
from weirhouse.plans.job import Job
from weirhouse.sources.run_log import logged_count_columns
from weirhouse.sources.tables import read_table

SCHEMA_WITH_DESCRIPTION = StructType([*MESSAGE_SCHEMA]).add("descripcion", "string")
SCHEMA_WITH_INGESTION_TIME = StructType([*SCHEMA_WITH_DESCRIPTION]).add(
    "fecha_ingreso", "timestamp_ntz"
)

_MERGED_SCHEMA = (
    StructType([*MESSAGE_SCHEMA])
    .add("fecha_actualizacion", "date")
    .add("descripcion", "string")
)
_CHANNEL_SCHEMA = "record_id bigint, canal string, comunicacion_id string, user_id string, fecha string, estado string"
_TYPED_SCHEMA = """record_id bigint, comunicacion_id bigint, user_id bigint, fecha date, estado string,
    received_at timestamp_ntz"""
_PERIOD_SCHEMA = """comunicacion_id string, version_no int, estado string, valid_from timestamp_ntz,
    valid_to timestamp_ntz, n_records bigint"""
_SUMMARY_SCHEMA = (
    "fecha date, estado string, n_records bigint, n_users bigint, refreshed boolean"
)

# A record is valid if both IDs contain only digits and the date parses, ignoring leading and trailing spaces.
_PARSERS = {
    "comunicacion_id": lambda col: parse_digits(trim(col)),
    "user_id": lambda col: parse_digits(trim(col)),
    "fecha": lambda col: parse_date(trim(col)),
}

add_description = add_constant("descripcion", DESCRIPTION)


def build_feed_transforms(run_time: datetime) -> list[Transform]:
    """Return the transforms shared by batch and streaming loads: add the description, then the ingestion time."""
    return [add_description, add_ingestion_time("fecha_ingreso", run_time)]


def batch_etl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the trusted table with the feed's ``MESSAGE_SCHEMA`` columns plus a description, and return it."""
    job = Job(spark, data_dir, output_dir)
    job.run("messages", [add_description], write_to(job.trusted), MESSAGE_SCHEMA)
    return job.read(job.trusted, SCHEMA_WITH_DESCRIPTION)


def batch_etl_chained(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Like ``batch_etl``, with a second transform that adds ``run_time`` as the ingestion timestamp."""
    job = Job(spark, data_dir, output_dir)
    job.run(
        "messages",
        build_feed_transforms(run_time),
        write_to(job.trusted),
        MESSAGE_SCHEMA,
    )
    return job.read(job.trusted, SCHEMA_WITH_INGESTION_TIME)


def batch_etl_no_transform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the feed's ``MESSAGE_SCHEMA`` columns unchanged to the trusted table and return it."""
    job = Job(spark, data_dir, output_dir)
    job.run("messages", [], write_to(job.trusted), MESSAGE_SCHEMA)
    return job.read(job.trusted, MESSAGE_SCHEMA)


def message_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each message's status history with validity periods (SCD Type 2).

    Consecutive records with the same status form one period. ``valid_to`` is null for the current period.
    """
    job = Job(spark, data_dir, output_dir)
    build_periods = partial(
        validity_periods,
        key="comunicacion_id",
        value="estado",
        order=["received_at", "record_id"],
    )
    job.run("messages", [build_periods], write_to(job.trusted))
    return job.read(job.trusted, _PERIOD_SCHEMA)


def entity_strategy_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load each channel with its own transforms and return all rows, with ``error`` set for unknown channels."""
    job = Job(spark, data_dir, output_dir)
    strategies = {
        "sms": [add_description],
        "correo": build_feed_transforms(run_time),
        "push": [],
    }
    load = StrategyLoad(job.trusted, job.errors, "canal", strategies)
    job.run("messages", [], load, _CHANNEL_SCHEMA)
    return load.read_back(read_table(spark, data_dir, "messages", _CHANNEL_SCHEMA))


def typed_daily_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return deduplicated, typed records partitioned by day. Records that fail to parse are quarantined."""
    job = Job(spark, data_dir, output_dir)
    job.run(
        "messages",
        [],
        TypedLoad(
            job.trusted,
            RECORD_SCHEMA.names,
            _PARSERS,
            job.errors,
            partition_by=["fecha"],
        ),
    )
    return job.read(job.trusted, _TYPED_SCHEMA)


def load_row_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid records and return the logged counts of read, duplicate, rejected and written rows.

    The last three sum to the rows read. A rejected record adds to the ``bad_*`` count of each invalid column.
    """
    job = Job(spark, data_dir, output_dir)
    run_id = job.run(
        "messages", [], TypedLoad(job.trusted, RECORD_SCHEMA.names, _PARSERS)
    )
    error_metrics = (f"bad_{name}" for name in _PARSERS)
    count_cols = logged_count_columns(
        "rowsRead", "rowsRepeated", "rowsRejected", "rowsWritten", *error_metrics
    )
    return job.log.read(run_id).select(*count_cols)


def append_reshaped_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutover: datetime = CUTOVER,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write rows before ``cutover`` with the old schema, append the rest with a new one, and read both as one table."""
    job = Job(spark, data_dir, output_dir)
    before_cutover = F.col("received_at") < timestamp_ntz_literal(cutover)
    old_schema_transforms = [select_columns(*MESSAGE_SCHEMA.names)]
    new_schema_transforms = [
        *old_schema_transforms,
        drop_columns("user_id"),
        add_constant("fecha_actualizacion", run_time.date()),
        add_constant("descripcion", "Prueba"),
    ]
    job.run(
        "messages",
        [filter_rows(before_cutover), *old_schema_transforms],
        write_to(job.trusted),
    )
    job.run(
        "messages",
        [filter_rows(~before_cutover), *new_schema_transforms],
        write_to(job.trusted, "append"),
    )
    return job.read(job.trusted, _MERGED_SCHEMA)


def _count_by_day_and_status(records: DataFrame) -> DataFrame:
    return records.groupBy("fecha", "estado").agg(
        count_distinct("record_id").alias("n_records"),
        count_distinct("user_id").alias("n_users"),
    )


def reload_recent_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Recompute the daily summary for dates that received rows in the lookback window, and return the summary.

    If the summary does not exist, it is first built from the rows received before the lookback window.
    """
    job = Job(spark, data_dir, output_dir)
    feed_df = read_table(spark, data_dir, "messages").withColumn(
        "fecha", parse_date(F.col("fecha"))
    )
    valid_df = feed_df.where(F.col("fecha").isNotNull())
    is_recent = F.col("received_at") >= timestamp_ntz_literal(
        look_back_start(today, days_back)
    )

    summary = DailySummary(job.trusted, "fecha", _count_by_day_and_status)
    summary.create(valid_df.where(~is_recent))
    summary.refresh(valid_df, arrivals=valid_df.where(is_recent))
    return job.read(job.trusted, _SUMMARY_SCHEMA)


def message_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's string columns by month to detect data quality drift before loading."""
    feed_df = read_table(spark, data_dir, "messages").withColumn(
        "received_month", truncate_to_month(F.col("received_at"))
    )
    return profile_text_columns(
        feed_df, "received_month", [*MESSAGE_SCHEMA.names, "canal", "detalle"]
    )
