"""The run log: one Parquet table with an entry per flow run, and another with the invalid files those runs found."""

import hashlib
import json
import re
import threading
import time
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weirhouse.functions.errors import (
    DATA_ERROR_KEY,
    EXECUTION_ERROR_KEY,
    NO_ERRORS,
    latest_run_failed,
)
from weirhouse.functions.times import timestamp_ntz_literal, utc_now
from weirhouse.session import run_concurrently
from weirhouse.sources.storage import (
    exists,
    read_folder,
    read_record,
    write_folder,
    write_record,
)
from weirhouse.sources.tables import SCHEMAS
from weirhouse.sources.workspace import new_scratch_path

# Extends the lake's run log schema with two columns, so reports on that table also work on logs written here.
ENTRY_SCHEMA = SCHEMAS["run_log"] + ", is_stream boolean, labels map<string,string>"
BAD_FILE_SCHEMA = "run_id bigint, entity string, reported_at timestamp_ntz, message string, file_path string"

_RUN_IDS_PER_DAY = 24 * 60 * 60 * 10**6


@dataclass(frozen=True)
class Outcome:
    """The metrics and status that a load reports for its run log entry.

    ``batch_id`` is a stream's last micro-batch ID; it is None if the stream had no new data, and 0 for a batch run.
    """

    counts: Mapping[str, int] = field(default_factory=dict)
    data_error: str = NO_ERRORS
    batch_id: int | None = 0
    labels: Mapping[str, str] = field(default_factory=dict)


def new_run_id() -> int:
    """Return the current epoch time in microseconds as a run ID, so that later runs get higher IDs."""
    return time.time_ns() // 1000


def logged_count_columns(*names: str) -> list[Column]:
    """Return the named operation metrics as snake_case columns: ``rowsRead`` becomes ``rows_read``."""
    return [
        col("operation_metrics")[name].alias(re.sub("(?=[A-Z])", "_", name).lower())
        for name in names
    ]


class FileReport:
    """Tracks a run's invalid files. Executors write one row per file under ``folder``; the driver keeps only counts."""

    def __init__(
        self, folder: str, run_id: int | None = None, entity: str | None = None
    ) -> None:
        self._folder = folder
        self._run_id = run_id
        self._entity = entity
        self._counts = Counter()
        self._lock = threading.Lock()

    def add(self, verdicts: DataFrame) -> str:
        """Record the files with a non-null ``message``, and return the data error for those files only."""
        invalid_df = verdicts.where(col("message").isNotNull()).select(
            lit(self._run_id).cast("bigint").alias("run_id"),
            lit(self._entity).cast("string").alias("entity"),
            timestamp_ntz_literal(utc_now()).alias("reported_at"),
            "message",
            "file_path",
        )
        partition_path = f"{self._folder}/part=p{uuid.uuid4().hex}"
        actions = [
            invalid_df.groupBy("message").count().collect,
            partial(write_folder, invalid_df, partition_path, mode="error"),
        ]
        counts = dict(run_concurrently(verdicts.sparkSession, actions)[0])
        with self._lock:
            self._counts.update(counts)
        return _format_report(counts, partition_path) or NO_ERRORS

    def data_error(self) -> str | None:
        """Return ``[{message, n_files, listed_under}]`` as JSON sorted by message, or None if no file was invalid."""
        return _format_report(self._counts, self._folder)


def _format_report(counts: Mapping[str, int], folder: str) -> str | None:
    groups = [
        {"message": message, "n_files": counts[message], "listed_under": folder}
        for message in sorted(counts)
    ]
    return json.dumps(groups) if groups else None


_current_report: ContextVar[FileReport | None] = ContextVar(
    "current_report", default=None
)


def report_invalid_files(verdicts: DataFrame) -> str:
    """Add invalid files to the current flow's report, and return the data error for them.

    The report is written immediately, so it survives a later failure. Outside a flow it is written to a new shared
    scratch folder.
    """
    return (
        _current_report.get()
        or FileReport(new_scratch_path(verdicts.sparkSession, "report"))
    ).add(verdicts)


@dataclass(frozen=True)
class RunLog:
    """The run log stored at ``path``, partitioned by the day each run started.

    Each entry is a separate file, so multiple applications can write concurrently.
    """

    spark: SparkSession
    path: str

    def record(
        self,
        run_id: int,
        entity: str,
        outcome: Outcome,
        *,
        duration_s: float,
        is_stream: bool,
        execution_error: str = NO_ERRORS,
    ) -> None:
        """Write an entry, atomically replacing any existing entry for the same entity and run ID."""
        entry = {
            "run_id": run_id,
            "entity": entity,
            "operation_metrics": dict(outcome.counts),
            "errors": {
                DATA_ERROR_KEY: outcome.data_error,
                EXECUTION_ERROR_KEY: execution_error,
            },
            "batch_id": outcome.batch_id,
            "duration_s": duration_s,
            "finished_at": utc_now(),
            "is_stream": is_stream,
            "labels": dict(outcome.labels),
        }
        write_record(
            self.spark,
            f"{self.path}/{_entry_path(run_id, entity)}.parquet",
            ENTRY_SCHEMA,
            entry,
            replace=True,
        )

    def run_id_for(self, replay_key: str) -> int:
        """Get or create the run ID for ``replay_key``. The same key always returns the same ID."""
        path = f"{self.path}/_run_ids/{replay_key}.parquet"
        if not exists(self.spark, path):
            write_record(
                self.spark,
                path,
                "run_id bigint",
                {"run_id": new_run_id()},
                replace=False,
            )
        return read_record(self.spark, path)["run_id"]

    @contextmanager
    def reporting(self, run_id: int, entity: str) -> Iterator[FileReport]:
        """Route ``report_invalid_files`` calls made within this context to this run's report."""
        report = FileReport(
            f"{self.path}/_bad_files/{_entry_path(run_id, entity)}", run_id, entity
        )
        token = _current_report.set(report)
        try:
            yield report
        finally:
            _current_report.reset(token)

    def read(self, run_id: int | None = None) -> DataFrame:
        """Return all entries, or scan only the files for ``run_id`` if given. Reading does not remove entries."""
        if run_id is None:
            return read_folder(
                self.spark, self.path, ENTRY_SCHEMA, recursiveFileLookup=True
            )
        return read_folder(
            self.spark,
            f"{self.path}/{_day_partition(run_id)}",
            ENTRY_SCHEMA,
            pathGlobFilter=f"{run_id}-*",
        )

    def bad_files(self) -> DataFrame:
        """Return one row per reported invalid file, including those from runs that later failed or were killed."""
        return read_folder(
            self.spark,
            f"{self.path}/_bad_files",
            BAD_FILE_SCHEMA,
            recursiveFileLookup=True,
        )

    def finished(self, entities: Collection[str], since_run_id: int = 0) -> set[str]:
        """Return the ``entities`` whose latest run at or after ``since_run_id`` succeeded."""
        entries_df = self.read().where(
            col("entity").isin(*entities) & (col("run_id") >= since_run_id)
        )
        latest_df = entries_df.groupBy("entity").agg(
            latest_run_failed().alias("failed")
        )
        return {row.entity for row in latest_df.where("NOT failed").collect()}


def _day_partition(run_id: int) -> str:
    return f"day={run_id // _RUN_IDS_PER_DAY}"


def _entry_path(run_id: int, entity: str) -> str:
    return f"{_day_partition(run_id)}/{run_id}-{hashlib.sha256(entity.encode()).hexdigest()}"
