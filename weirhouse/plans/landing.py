"""Validation, quarantine and ingestion jobs for the ``csv_files`` and ``parquet_files`` landing folders."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2

from weirhouse.functions.paths import last_segment
from weirhouse.operators import ingestion, schema_reports
from weirhouse.operators.flows import Flow, Load, Transform, run_flow
from weirhouse.operators.groups import join_aggregate
from weirhouse.operators.ingestion import (
    Ingestion,
    ScheduledIngestion,
    TolerantIngestion,
    Validation,
)
from weirhouse.operators.loads import merge_into, write_to
from weirhouse.operators.transforms import filter_rows
from weirhouse.plans.changes import open_trusted_messages_table
from weirhouse.plans.defaults import (
    DAYS_BACK,
    LANDED_CSV,
    LANDED_FORMATS,
    LANDED_PARQUET,
    MESSAGE_SCHEMA,
    TODAY,
)
from weirhouse.plans.job import Job
from weirhouse.session import run_concurrently, spread
from weirhouse.sources.csv_files import CsvFormat
from weirhouse.sources.landed import ORIGIN, FileFormat, loaded_schema
from weirhouse.sources.parquet_files import DriftingParquetFormat
from weirhouse.sources.tables import read_table

SITE_UTC_OFFSET = timedelta(hours=-5)


def _landing_table_name(file_format: FileFormat) -> str:
    return f"{file_format.name}_files"


def _read_landed_files(
    spark: SparkSession, data_dir: str, file_format: FileFormat
) -> DataFrame:
    return read_table(spark, data_dir, _landing_table_name(file_format))


def _run(job: Job, file_format: FileFormat, load: Load, *transforms: Transform) -> None:
    job.run(_landing_table_name(file_format), [spread, *transforms], load)


def _read_validation_report(job: Job, file_format: FileFormat) -> DataFrame:
    _run(
        job,
        file_format,
        Validation(file_format, job.quarantine, job.verdicts, job.report),
    )
    return job.read(job.report, ingestion.REPORT_SCHEMA).orderBy("message")


def _ingest(job: Job, file_format: FileFormat, *file_filters: Transform) -> DataFrame:
    """Overwrite the trusted folder with the records from valid files and return those records."""
    schema = loaded_schema(file_format)
    _run(
        job,
        file_format,
        Ingestion(file_format, job.quarantine, write_to(job.trusted, schema=schema)),
        *file_filters,
    )
    return job.read(job.trusted, schema)


def _make_lookback_filter(today: date, days_back: int) -> Transform:
    return partial(ingestion.recent_files, today=today, days_back=days_back)


def csv_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each landed CSV file's extension, encoding and records, and quarantine invalid files."""
    job = Job(spark, data_dir, output_dir)
    _run(job, LANDED_CSV, Validation(LANDED_CSV, job.quarantine, job.verdicts))
    return job.read(
        job.verdicts, "file_path string, message string, n_records bigint, n_bad bigint"
    )


def parquet_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each landed Parquet file's extension, footer, nested schema and data, and quarantine invalid files."""
    job = Job(spark, data_dir, output_dir)
    _run(job, LANDED_PARQUET, Validation(LANDED_PARQUET, job.quarantine, job.verdicts))
    results_df = job.read(
        job.verdicts,
        "file_path string, message string, n_records bigint, detail string",
    )
    return results_df.withColumnRenamed("n_records", "n_rows")


def csv_validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the landed CSV files and return the invalid files grouped by error message."""
    return _read_validation_report(Job(spark, data_dir, output_dir), LANDED_CSV)


def parquet_validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the landed Parquet files and return a report whose error messages list the mismatched columns."""
    return _read_validation_report(Job(spark, data_dir, output_dir), LANDED_PARQUET)


def csv_validated_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Load fully valid CSV files in the lookback window, quarantine invalid files, and return the typed rows."""
    return _ingest(
        Job(spark, data_dir, output_dir),
        LANDED_CSV,
        _make_lookback_filter(today, days_back),
    )


def parquet_validated_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Load fully valid Parquet files in the lookback window, quarantine invalid files, and return the loaded rows."""
    return _ingest(
        Job(spark, data_dir, output_dir),
        LANDED_PARQUET,
        _make_lookback_filter(today, days_back),
    )


def parquet_declared_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load Parquet files into one table with the declared schema, tolerating schema drift, and return the table."""
    return _ingest(
        Job(spark, data_dir, output_dir), DriftingParquetFormat(MESSAGE_SCHEMA)
    )


def parquet_ingest_and_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Validate the Parquet files in the lookback window, upsert their rows, and return the trusted table.

    ``received_at`` is the source file's modification time. Ties go to the highest ``file_path``, then ``line_no``.
    """
    job = Job(spark, data_dir, output_dir)
    table = open_trusted_messages_table(spark, data_dir, job.trusted)
    merge = merge_into(table, tie_break=["file_path", "line_no"])
    load = Ingestion(
        LANDED_PARQUET,
        job.quarantine,
        lambda df: merge(df.withColumnRenamed("file_updated_at", "received_at")),
    )
    _run(job, LANDED_PARQUET, load, _make_lookback_filter(today, days_back))
    return table.read()


def csv_tolerant_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return all valid CSV records, even from partially invalid files, and quarantine invalid records."""
    job = Job(spark, data_dir, output_dir)
    _run(job, LANDED_CSV, TolerantIngestion(LANDED_CSV, job.trusted, job.errors))
    return job.read(
        job.trusted, loaded_schema(LANDED_CSV, origin=["file_path", "line_no"])
    )


def load_csv_feed(
    files: DataFrame, csv_format: CsvFormat, output_dir: str | None = None
) -> DataFrame:
    """Load ``files`` with the read options of ``csv_format`` and return every record with its validation status.

    Valid records go to the trusted folder and invalid records to the error folder. Rows flagged ``is_bad`` have null
    data columns, and ``file_valid`` is true if the source file has no invalid records.
    """
    job = Job(files.sparkSession, "", output_dir)
    run_flow(
        Flow(
            "csv_files",
            lambda _: files,
            [spread],
            TolerantIngestion(csv_format, job.trusted, job.errors),
        ),
        job.log,
    )
    valid_df = job.read(
        job.trusted, loaded_schema(csv_format, origin=["file_path", "line_no"])
    ).withColumn("is_bad", lit(False))
    invalid_df = job.read(job.errors, "file_path string, line_no bigint").withColumn(
        "is_bad", lit(True)
    )
    invalid_files_df = invalid_df.select(
        "file_path", lit(False).alias("file_valid")
    ).distinct()
    records_df = valid_df.unionByName(invalid_df, allowMissingColumns=True)
    return join_aggregate(records_df, invalid_files_df, ["file_path"], "left").fillna(
        True, "file_valid"
    )


def ingest_new_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    today: date,
    days_back: int = DAYS_BACK,
    transforms: Sequence[Transform] = (),
    file_format: FileFormat = LANDED_CSV,
) -> None:
    """Run one incremental load, appending or quarantining each unprocessed file in the lookback window."""
    job = Job(spark, data_dir, output_dir)
    load = ScheduledIngestion(
        file_format, job.quarantine, job.trusted, today, days_back, transforms
    )
    job.run(
        _landing_table_name(file_format), [spread], load, run_date=today.isoformat()
    )


def ingestion_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the run date and the rejection reason or row count for each file processed by ``ingest_new_files``.

    Rejections come from the run log, and row counts come from the trusted folder.
    """
    job = Job(spark, "", output_dir)
    row_counts_df = (
        job.read(job.trusted, ORIGIN)
        .groupBy("file_path", col("file_updated_at").alias("updated_at"))
        .count()
    )
    loaded_df = ingestion.read_loaded_files(spark, job.trusted).join(
        row_counts_df, ["file_path", "updated_at"], "left"
    )
    runs_df = job.log.read().select(
        "run_id", "entity", col("labels")["run_date"].cast("date").alias("run_date")
    )
    processed_df = (
        job.log.bad_files()
        .join(runs_df, ["run_id", "entity"], "left")
        .unionByName(loaded_df, allowMissingColumns=True)
    )
    return processed_df.select(
        "file_path", "run_date", "message", coalesce("count", lit(0)).alias("n_rows")
    )


def csv_rejected_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return invalid CSV records with their location, raw text and rejection reason for resubmission."""
    job = Job(spark, data_dir, output_dir)
    _run(job, LANDED_CSV, write_to(job.errors), LANDED_CSV.read_bad)
    return job.read(
        job.errors, "file_path string, line_no bigint, raw_line string, reason string"
    )


def csv_first_record_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate only the first record of each CSV file, as a cheap check for upstream schema changes."""
    return LANDED_CSV.probe(_read_landed_files(spark, data_dir, LANDED_CSV))


def quarantine_invalid_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid files from both landing folders and return the quarantined files with SHA-256 checksums."""
    job = Job(spark, data_dir, output_dir)
    tasks = [
        partial(_run, job, fmt, ingestion.make_quarantine_load(fmt, job.quarantine))
        for fmt in LANDED_FORMATS
    ]
    run_concurrently(spark, tasks)
    sha256 = sha2("file_bytes", 256).alias("sha256")
    return job.quarantine.files().select(
        "file_format", "file_path", "size_bytes", sha256, "reason"
    )


def recover_quarantined_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover, write and return the rows of quarantined Parquet files whose declared columns are intact.

    Many files are rejected for schema drift or corruption in columns that the message tables do not need.
    """
    job = Job(spark, data_dir, output_dir)
    tolerant_format = DriftingParquetFormat(MESSAGE_SCHEMA)
    schema = loaded_schema(tolerant_format)
    _run(
        job,
        LANDED_PARQUET,
        ingestion.make_quarantine_load(LANDED_PARQUET, job.quarantine),
    )
    transforms = [
        filter_rows(col("file_format") == tolerant_format.name),
        tolerant_format.read_valid,
    ]
    load = write_to(job.recovered, schema=schema)
    run_flow(
        Flow("quarantine", lambda _: job.quarantine.files(), transforms, load), job.log
    )
    return job.read(job.recovered, schema)


def landing_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and invalid file and byte counts per format and day."""
    return ingestion.union_by_format(
        {
            file_format.name: ingestion.compute_daily_quality(
                spread(_read_landed_files(spark, data_dir, file_format)), file_format
            )
            for file_format in LANDED_FORMATS
        }
    )


def recent_local_files(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    days_back: int = DAYS_BACK,
    utc_offset: timedelta = SITE_UTC_OFFSET,
) -> DataFrame:
    """Return files from both landing folders modified within the lookback window, using the site's local date."""
    files_df = ingestion.union_by_format(
        {fmt.name: _read_landed_files(spark, data_dir, fmt) for fmt in LANDED_FORMATS}
    )
    return ingestion.recent_files(files_df, today, days_back, utc_offset).select(
        "file_format",
        "file_path",
        last_segment(col("file_path")).alias("file_name"),
        (col("updated_at") + lit(utc_offset)).cast("date").alias("local_date"),
    )


def parquet_footer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf fields and row counts from the landed Parquet files' footers, without decoding their data."""
    return schema_reports.build_footer_catalog(
        spread(_read_landed_files(spark, data_dir, LANDED_PARQUET))
    )


def parquet_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed Parquet file's missing, unexpected and type-mismatched fields, including nested fields."""
    return schema_reports.diff_footer_schemas(
        spread(_read_landed_files(spark, data_dir, LANDED_PARQUET)), LANDED_PARQUET
    )


def schema_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize schema drift in landed Parquet files by field: first occurrence and affected file and row counts."""
    return schema_reports.summarize_drift_by_field(
        spread(_read_landed_files(spark, data_dir, LANDED_PARQUET)), LANDED_PARQUET
    )
