"""Load steps and micro-batch handlers for streaming flows.

After a crash, Spark replays the last micro-batch. Every handler here is idempotent, which together with
checkpointing ensures that each row is loaded exactly once.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain, pairwise
from operator import or_
from types import MappingProxyType
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, floor, lit, pmod
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from weirhouse.functions.errors import NO_ERRORS
from weirhouse.operators.flows import Load
from weirhouse.operators.ingestion import Ingestion, Validation
from weirhouse.operators.loads import merge_into, write_to
from weirhouse.operators.quarantine import Quarantine
from weirhouse.operators.stored_tables import StoredTable
from weirhouse.session import spread
from weirhouse.sources.landed import FileFormat, loaded_schema
from weirhouse.sources.run_log import Outcome, RunLog
from weirhouse.sources.storage import exists, read_folder, write_folder
from weirhouse.sources.workspace import scratch
from weirhouse.streaming.queries import OBSERVED_COUNTS, await_completion

# Arguments for DataStreamWriter.trigger: process all available data, then stop.
RUN_ONCE = MappingProxyType({"availableNow": True})

# Limits on the per-batch metadata collected to the driver. Partition IDs wrap around.
_MAX_PARTITIONS = 4096
_MAX_BUCKETS = 4096
_MAX_RANGES = 16


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch. ``stream_id`` is stored in the checkpoint, so it is stable across restarts."""

    rows: DataFrame
    batch_id: int
    stream_id: str

    @property
    def key(self) -> str:
        """An idempotency key that is unique to this batch and stable across replays."""
        return f"{self.stream_id}-{self.batch_id}"

    def folder(self, table_path: str) -> str:
        """Return this batch's partition path within a table. Overwriting it acts as an idempotent append."""
        return f"{table_path}/micro_batch={self.key}"


@dataclass(frozen=True)
class SeenRows:
    """Tracks a stream's processed rows at ``path``. Rows with the same ``key`` must be exact duplicates.

    This catches late duplicates that a watermark would miss, without an unbounded state store. ``position`` is an
    integer derived from the key that is similar for rows arriving together, such as an ID or an hour. The state is
    partitioned into ranges of ``shelf_size`` positions. A batch lists only the partitions it touches and reads only the
    files that overlap its position ranges, so its cost does not grow with the history.
    """

    path: str
    key: Sequence[str]
    position: Column
    shelf_size: int

    def near(self, df: DataFrame) -> DataFrame:
        """Return a superset of the state rows at the positions in ``df``, with its columns and ``micro_batch``."""
        spark = df.sparkSession
        reader = spark.read.schema(
            StructType([*df.schema])
            .add("position", "long")
            .add("micro_batch", "string")
        )
        partition_ids, ranges = (
            self._reach(df) if exists(spark, self.path) else ([], [])
        )
        paths = [
            path
            for partition_id in partition_ids
            if exists(spark, path := f"{self.path}/shelf={partition_id}")
        ]
        if not paths:
            return reader.parquet()
        in_range = reduce(or_, (col("position").between(*bounds) for bounds in ranges))
        return (
            reader.option("basePath", self.path)
            .parquet(*paths)
            .where(in_range)
            .drop("shelf")
        )

    def new_in(self, batch: MicroBatch) -> DataFrame:
        """Deduplicate the batch and drop keys already processed by another batch."""
        seen_keys_df = self.near(batch.rows.select(*self.key)).where(
            col("micro_batch") != batch.key
        )
        return batch.rows.distinct().join(seen_keys_df, list(self.key), "left_anti")

    def add(self, batch: MicroBatch, df: DataFrame) -> None:
        """Write ``df`` as the batch's state, overwriting the output of any earlier attempt."""
        state_df = self._filed(df).withColumn("micro_batch", lit(batch.key))
        write_folder(
            state_df,
            self.path,
            mode="overwrite_partitions",
            partition_by=["shelf", "micro_batch"],
        )

    def _filed(self, df: DataFrame) -> DataFrame:
        position = coalesce(self.position.cast("long"), lit(0))
        partition_id = pmod(floor(position / self.shelf_size), lit(_MAX_PARTITIONS))
        return df.withColumns({"position": position, "shelf": partition_id})

    def _reach(self, df: DataFrame) -> tuple[list[int], list[tuple[int, int]]]:
        """Return the state partition IDs for ``df`` and ranges covering its positions, split at the largest gaps."""
        positions_df = self._filed(df)
        bounds = [F.min("position").alias("low"), F.max("position").alias("high")]
        partition_ids, low, high = positions_df.agg(
            collect_set("shelf"), *bounds
        ).first()
        if not partition_ids:
            return [], []
        bucket = floor(
            (col("position") - float(low)) / max(1.0, (high - low) / _MAX_BUCKETS)
        )
        buckets = sorted(positions_df.groupBy(bucket).agg(*bounds).collect())
        gaps = sorted(
            ((prev.high, curr.low) for prev, curr in pairwise(buckets)),
            key=lambda gap: gap[0] - gap[1],
        )
        endpoints = sorted([low, high, *chain.from_iterable(gaps[: _MAX_RANGES - 1])])
        return partition_ids, list(zip(endpoints[::2], endpoints[1::2]))


BatchHandler = Callable[[MicroBatch], Outcome | None]


def append_stream(
    path: str, checkpoint_dir: str, trigger: Mapping[str, Any] = RUN_ONCE
) -> Load:
    """Append the stream directly to a Parquet directory using Spark's exactly-once file sink."""

    def load(stream_df: DataFrame) -> DataStreamWriter:
        observed_df = stream_df.observe(
            OBSERVED_COUNTS, count(lit(1)).alias("rowsWritten")
        )
        writer = observed_df.writeStream.format("parquet").options(
            path=path, checkpointLocation=checkpoint_dir
        )
        return writer.trigger(**trigger)

    return load


def foreach_batch(
    handler: BatchHandler,
    checkpoint_dir: str,
    trigger: Mapping[str, Any] = RUN_ONCE,
    output_mode: str = "append",
) -> Load:
    """Call ``handler`` on each micro-batch, then delete any scratch tables it created.

    The run's counts are summed across batches, except for ``numRows`` (the table size), which comes from the last
    batch. The run's report includes invalid files from all batches; for other data errors, only the last is kept.
    """

    def handle_with_cleanup(batch: MicroBatch) -> Outcome:
        with scratch(batch.rows.sparkSession):
            return handler(batch) or Outcome()

    def load(stream_df: DataFrame) -> Outcome:
        totals, data_error, run_in_context = Counter(), NO_ERRORS, copy_context().run

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal data_error
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            outcome = run_in_context(
                handle_with_cleanup, MicroBatch(batch_df, batch_id, stream_id)
            )
            totals.pop("numRows", None)
            totals.update(outcome.counts)
            if outcome.data_error != NO_ERRORS:
                data_error = outcome.data_error

        writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(
            output_mode
        )
        query_outcome = await_completion(
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
        return Outcome(dict(totals), data_error, query_outcome.batch_id)

    return load


def append_batch(
    path: str, accept: Column | None = None, labels: Mapping[str, Column] | None = None
) -> BatchHandler:
    """Append rows matching ``accept`` and count rejected rows. ``labels`` are aggregates that describe a batch."""

    def handle(batch: MicroBatch) -> Outcome:
        label_exprs = {
            name: label.cast("string") for name, label in (labels or {}).items()
        }
        measures = {"read": count(lit(1)), **label_exprs}
        metrics = write_folder(
            batch.rows, batch.folder(path), measures=measures, keep=accept
        )
        n_read = metrics["read"]
        n_written = metrics["rows"]
        counts = {
            "rowsRead": n_read,
            "rowsWritten": n_written,
            "rowsRejected": n_read - n_written,
        }
        return Outcome(counts, labels={name: metrics[name] for name in label_exprs})

    return handle


def append_deduplicated(
    path: str, key: Sequence[str], position: Column, shelf_size: int = 2**24
) -> BatchHandler:
    """Append one row per ``key`` not already in the table at ``path``, tracking keys in a ``SeenRows``."""
    state = SeenRows(f"{path}/_keys", key, position, shelf_size)

    def handle(batch: MicroBatch) -> Outcome:
        metrics = write_folder(state.new_in(batch), batch.folder(path))
        state.add(
            batch,
            read_folder(
                batch.rows.sparkSession,
                batch.folder(path),
                batch.rows.select(*key).schema,
            ),
        )
        return Outcome({"rowsWritten": metrics["rows"]})

    return handle


def merge_batch(table: StoredTable) -> BatchHandler:
    """Upsert each micro-batch into a stored table. A replay reports the counts of the original merge."""
    return lambda batch: merge_into(table, replay_key=batch.key)(batch.rows)


def ingest_batch(
    file_format: FileFormat, quarantine: Quarantine, path: str
) -> BatchHandler:
    """For each micro-batch of landed files, quarantine invalid files and append the records from valid ones."""

    def handle(batch: MicroBatch) -> Outcome:
        append = write_to(batch.folder(path), schema=loaded_schema(file_format))
        return Ingestion(file_format, quarantine, append)(spread(batch.rows))

    return handle


def validate_batch(
    file_format: FileFormat, quarantine: Quarantine, results_path: str
) -> BatchHandler:
    """For each micro-batch of landed files, quarantine invalid files and append every file's validation result."""
    return lambda batch: Validation(
        file_format, quarantine, batch.folder(results_path)
    )(spread(batch.rows))


def with_run_log(handler: BatchHandler, run_log: RunLog, entity: str) -> BatchHandler:
    """Wrap ``handler`` to write one run log entry per micro-batch. Replaying a batch overwrites its entry."""

    def handle_and_log(batch: MicroBatch) -> Outcome:
        start_time = time.monotonic()
        outcome = replace(handler(batch) or Outcome(), batch_id=batch.batch_id)
        duration_s = time.monotonic() - start_time
        run_log.record(
            run_log.run_id_for(batch.key),
            entity,
            outcome,
            duration_s=duration_s,
            is_stream=True,
        )
        return outcome

    return handle_and_log
