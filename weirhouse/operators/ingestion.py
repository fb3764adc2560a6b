"""Ingest landed files into trusted tables: select, validate, report, quarantine and load.

All files in a dataset are processed in the same few jobs, regardless of file count. Each is read once, in place, and
only invalid files have their bytes passed downstream. Intermediate data is cleaned up when the load ends.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    length,
    lit,
    sort_array,
    when,
)

from weirhouse.functions.paths import is_marker
from weirhouse.functions.times import timestamp_ntz_literal, look_back_start
from weirhouse.operators.flows import Transform, apply_transforms
from weirhouse.operators.loads import BatchLoad
from weirhouse.operators.quarantine import Quarantine
from weirhouse.session import run_concurrently
from weirhouse.sources.csv_files import CsvFormat
from weirhouse.sources.landed import FileFormat, ValidationResult, exclude_files
from weirhouse.sources.run_log import Outcome, report_invalid_files
from weirhouse.sources.storage import read_matching, rename, write_folder
from weirhouse.sources.workspace import scratch

REPORT_SCHEMA = "message string, n_files bigint, files array<string>"

_MANIFEST_DIR = "_files"
_MANIFEST_SCHEMA = "file_path string, updated_at timestamp_ntz, run_date date"


def filter_data_files(files: DataFrame) -> DataFrame:
    """Drop folder placeholders and success markers."""
    return files.where(~is_marker(col("file_path")))


def recent_files(
    files: DataFrame, today: date, days_back: int, utc_offset: timedelta = timedelta()
) -> DataFrame:
    """Keep the data files modified at most ``days_back`` whole days before ``today``, local to ``utc_offset``."""
    return filter_data_files(files).where(
        col("updated_at")
        >= timestamp_ntz_literal(look_back_start(today, days_back, utc_offset))
    )


def union_by_format(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with the same columns, adding each table's mapping key as ``file_format``."""
    labelled = (
        df.select(lit(format_name).alias("file_format"), "*")
        for format_name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def build_validation_report(verdicts: DataFrame) -> DataFrame:
    """Group invalid files by error message into ``(message, n_files, files)``, with sorted paths.

    All paths for a message must fit in one row. Nothing depends on this format: the run log has one row per file.
    """
    by_message = verdicts.where(col("message").isNotNull()).groupBy("message")
    return by_message.agg(
        count("*").alias("n_files"),
        sort_array(collect_list("file_path")).alias("files"),
    )


@dataclass(frozen=True)
class Validation:
    """A load that validates landed files, writes each result to ``verdicts`` and quarantines the invalid files.

    If ``report`` is set, the validation report is written to that path as a table.
    """

    file_format: FileFormat
    quarantine: Quarantine
    verdicts: str
    report: str | None = None

    def __call__(self, files: DataFrame) -> Outcome:
        format_name = self.file_format.name
        # Cache so that each file is decoded once. Partitions lost with an executor are recomputed.
        validated = _validate_files(
            filter_data_files(files), self.file_format
        ).persist()
        try:
            write_metrics = write_folder(
                validated.drop("file_bytes"),
                self.verdicts,
                measures={"invalid": count("message")},
            )
            newly_invalid = self.quarantine.leave_out(
                validated.where("message IS NOT NULL"), format_name
            )
            steps = [
                partial(report_invalid_files, validated),
                partial(self.quarantine.keep, newly_invalid, format_name),
            ]
            if self.report:
                steps.append(
                    partial(
                        write_folder, build_validation_report(validated), self.report
                    )
                )
            data_error, *_ = run_concurrently(files.sparkSession, steps)
        finally:
            validated.unpersist()
        return Outcome(
            {
                "filesChecked": write_metrics["rows"],
                "filesRejected": write_metrics["invalid"],
            },
            data_error,
        )


def make_quarantine_load(file_format: FileFormat, quarantine: Quarantine) -> BatchLoad:
    """Return a load that only quarantines invalid landed files, skipping those already quarantined."""

    def load(files: DataFrame) -> Outcome:
        validated = _validate_files(
            _exclude_quarantined(files, file_format, quarantine), file_format
        ).persist()
        try:
            return _report_and_quarantine(
                quarantine.leave_out(validated, file_format.name),
                file_format,
                quarantine,
            )
        finally:
            validated.unpersist()

    return load


@dataclass(frozen=True)
class Ingestion:
    """A load that quarantines invalid landed files and passes the records of valid files to ``load``."""

    file_format: FileFormat
    quarantine: Quarantine
    load: BatchLoad

    def __call__(self, files: DataFrame) -> Outcome:
        with scratch(files.sparkSession):
            verdicts, records = _validate_and_parse(
                files, self.file_format, self.quarantine
            )
            steps = [
                partial(
                    _report_and_quarantine, verdicts, self.file_format, self.quarantine
                ),
                partial(self.load, records),
            ]
            quarantine_outcome, load_outcome = run_concurrently(
                files.sparkSession, steps
            )
        return Outcome(
            {**quarantine_outcome.counts, **load_outcome.counts},
            quarantine_outcome.data_error,
        )


@dataclass(frozen=True)
class ScheduledIngestion:
    """An incremental load that appends unprocessed files from ``today`` and its lookback window to ``trusted``.

    A run writes its records and file manifest to a hidden staging folder, then commits them with a rename. A failed
    run therefore loads nothing, and the next run retries its valid files.
    """

    file_format: FileFormat
    quarantine: Quarantine
    trusted: str
    today: date
    days_back: int
    transforms: Sequence[Transform] = ()

    def __call__(self, files: DataFrame) -> Outcome:
        spark = files.sparkSession
        load_id = uuid.uuid4().hex
        pending_files = exclude_files(
            self._in_window(files),
            self._in_window(read_loaded_files(spark, self.trusted)),
        )
        staging_path = f"{self.trusted}/_{load_id}"
        with scratch(spark):
            verdicts, records = _validate_and_parse(
                pending_files, self.file_format, self.quarantine
            )
            quarantine_outcome = _report_and_quarantine(
                verdicts, self.file_format, self.quarantine
            )
            write_metrics = write_folder(
                apply_transforms(records, self.transforms), staging_path, mode="error"
            )
            manifest = (
                verdicts.where("message IS NULL")
                .select("file_path", "updated_at")
                .hint("rebalance")
            )
            write_folder(
                manifest.withColumn("run_date", lit(self.today)),
                f"{staging_path}/{_MANIFEST_DIR}",
                mode="error",
            )
        rename(spark, staging_path, f"{self.trusted}/load=l{load_id}")
        return Outcome(
            {**quarantine_outcome.counts, "rowsWritten": write_metrics["rows"]},
            quarantine_outcome.data_error,
        )

    def _in_window(self, files: DataFrame) -> DataFrame:
        tomorrow = timestamp_ntz_literal(look_back_start(self.today, days_back=-1))
        return recent_files(files, self.today, self.days_back).where(
            col("updated_at") < tomorrow
        )


def read_loaded_files(spark: SparkSession, trusted_path: str) -> DataFrame:
    """Return ``(file_path, updated_at, run_date)`` for the files that ``ScheduledIngestion`` loaded into a table."""
    return read_matching(
        spark, trusted_path, f"load=*/{_MANIFEST_DIR}/part-*", _MANIFEST_SCHEMA
    )


@dataclass(frozen=True)
class TolerantIngestion:
    """A load that validates landed CSV files per record: valid records go to ``trusted``, invalid ones to ``errors``.

    Files that contain invalid records or cannot be read are reported.
    """

    csv: CsvFormat
    trusted: str
    errors: str

    def __call__(self, files: DataFrame) -> Outcome:
        with scratch(files.sparkSession):
            valid_records, invalid_records, invalid_files = self.csv.sift_records(
                filter_data_files(files)
            )
            steps = [
                partial(
                    write_folder, valid_records.drop("file_updated_at"), self.trusted
                ),
                partial(write_folder, invalid_records, self.errors),
                partial(report_invalid_files, invalid_files),
            ]
            valid_metrics, invalid_metrics, data_error = run_concurrently(
                files.sparkSession, steps
            )
        n_valid = valid_metrics["rows"]
        n_invalid = invalid_metrics["rows"]
        return Outcome(
            {
                "rowsRead": n_valid + n_invalid,
                "rowsWritten": n_valid,
                "rowsRejected": n_invalid,
            },
            data_error,
        )


def compute_daily_quality(files: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return total and invalid file and byte counts per landing date."""
    size = coalesce(length("file_bytes"), lit(0))
    is_invalid = col("message").isNotNull()
    return (
        file_format.check(filter_data_files(files))
        .groupBy(col("updated_at").cast("date").alias("landed_on"))
        .agg(
            count("*").alias("n_files"),
            F.sum(size).alias("total_bytes"),
            count_if(is_invalid).alias("n_invalid"),
            F.sum(when(is_invalid, size).otherwise(0)).alias("invalid_bytes"),
        )
    )


def _exclude_quarantined(
    files: DataFrame, file_format: FileFormat, quarantine: Quarantine
) -> DataFrame:
    """Drop quarantined files from a listing, unless it has ``file_bytes``, which the join could shuffle."""
    if "file_bytes" in files.columns:
        return filter_data_files(files)
    return quarantine.leave_out(filter_data_files(files), file_format.name)


def _validate_files(files: DataFrame, file_format: FileFormat) -> DataFrame:
    """Validate files and set ``file_bytes`` to null for the valid ones."""
    validated = file_format.check(files)
    if "file_bytes" not in validated.columns:
        return validated
    return validated.withColumn(
        "file_bytes", when(col("message").isNotNull(), col("file_bytes"))
    )


def _validate_and_parse(
    files: DataFrame, file_format: FileFormat, quarantine: Quarantine
) -> ValidationResult:
    """Return the validation results and parsed records of the data files that are not quarantined."""
    verdicts, records = file_format.sift(
        _exclude_quarantined(files, file_format, quarantine)
    )
    if "file_bytes" not in files.columns or not quarantine.is_used(file_format.name):
        return ValidationResult(verdicts, records)
    quarantined_files = quarantine.among(
        verdicts.where("message IS NULL"), file_format.name
    )
    return ValidationResult(
        quarantine.leave_out(verdicts, file_format.name),
        exclude_files(records, quarantined_files),
    )


def _report_and_quarantine(
    verdicts: DataFrame, file_format: FileFormat, quarantine: Quarantine
) -> Outcome:
    """Report invalid files, then quarantine them.

    Later runs skip quarantined files, so in the reverse order a crash between the steps would lose the report.
    """
    data_error = report_invalid_files(verdicts)
    return Outcome(quarantine.keep(verdicts, file_format.name), data_error)
