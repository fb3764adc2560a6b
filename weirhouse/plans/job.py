"""Shared output paths, logging and flow execution for jobs that write data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weirhouse.operators.flows import Flow, Load, Transform, run_flow
from weirhouse.operators.quarantine import Quarantine
from weirhouse.sources.run_log import RunLog, new_run_id
from weirhouse.sources.storage import Schema, read_folder
from weirhouse.sources.tables import MICRO_BATCH_BYTES, read_table, stream_table
from weirhouse.sources.workspace import new_scratch_path


class Job:
    """Runs flows that read from ``data_dir`` and write under ``output_dir`` (default: a new shared scratch path)."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        root = (output_dir or new_scratch_path(spark, "job")).rstrip("/")
        self.trusted = f"{root}/trusted"
        self.errors = f"{root}/errors"
        self.rejected_files = f"{root}/rejected_files"
        self.recovered = f"{root}/recovered"
        self.verdicts = f"{root}/verdicts"
        self.report = f"{root}/report"
        self.checkpoint = f"{root}/checkpoint"
        self.log = RunLog(spark, f"{root}/run_log")
        self.batch_log = RunLog(spark, f"{root}/batch_log")
        self.quarantine = Quarantine(spark, self.errors)

    def run(
        self,
        table_name: str,
        transforms: Sequence[Transform],
        load: Load,
        schema: Schema | None = None,
        **labels: str,
    ) -> int:
        """Run a batch flow on a source table, log it under the table name, and return the run ID."""
        extract = partial(
            read_table, data_dir=self._data_dir, name=table_name, schema=schema
        )
        run_id = new_run_id()
        run_flow(Flow(table_name, extract, transforms, load, labels), self.log, run_id)
        return run_id

    def run_stream(
        self,
        table_name: str,
        transforms: Sequence[Transform],
        load: Load,
        schema: Schema | None = None,
        batch_bytes: int | None = MICRO_BATCH_BYTES,
    ) -> None:
        """Run a streaming flow on a source table and log it under the table name."""
        extract = partial(
            stream_table,
            data_dir=self._data_dir,
            name=table_name,
            schema=schema,
            batch_bytes=batch_bytes,
        )
        run_flow(Flow(table_name, extract, transforms, load), self.log)

    def read(self, path: str, schema: Schema) -> DataFrame:
        """Read one of the job's output directories with the given schema."""
        return read_folder(self._spark, path, schema)
