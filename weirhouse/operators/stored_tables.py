"""A versioned Parquet table with merge and delete support and a commit history.

Parquet files are immutable, so each operation writes a new folder and then appends a commit that lists the folders
of the new version. Readers use the latest commit, so a failed operation is never visible to them. This module
never deletes folders. Only one application may write to a table at a time.
"""

import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    lit,
    max_by,
    struct,
)

from weirhouse.functions.times import utc_now
from weirhouse.operators.groups import get_latest_per_key
from weirhouse.session import BROADCAST_BYTES, estimate_broadcast_size, can_broadcast
from weirhouse.sources.storage import (
    Schema,
    as_struct,
    exists,
    read_folder,
    read_record,
    write_folder,
    write_record,
)
from weirhouse.sources.tables import SCHEMAS

# Extends the lake's table history schema with three columns, so reports on that table also work on this history.
HISTORY_SCHEMA = (
    SCHEMAS["table_history"]
    + ", folders array<string>, replay_key string, pending_bytes bigint"
)


@dataclass(frozen=True)
class Commit:
    """An entry in a table's commit history.

    ``folders`` lists the base snapshot, followed by the delta folders of later merges. ``pending_bytes`` is the
    estimated broadcast size of the keys in those deltas.
    """

    table_id: int
    commit_version: int
    committed_at: datetime
    operation: str
    operation_metrics: dict[str, str]
    folders: list[str]
    replay_key: str | None
    pending_bytes: int | None = None

    def count(self, metric: str) -> int:
        """Return an operation metric as an integer."""
        return int(self.operation_metrics[metric])


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table at ``path``. Merging requires a ``key``, and ``order`` columns to determine the latest row.

    A merge writes only the changed rows. The table is compacted into one folder after ``max_merges`` merges, or as
    soon as the delta keys exceed the ``max_pending_bytes`` broadcast limit, so reads never shuffle the base snapshot.
    For tables with at least ``large_rows`` rows, a merge pre-filters the target by the source keys if they are small
    enough to broadcast, which avoids shuffling all target keys.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    table_id: int = 0
    max_merges: int = 24
    max_pending_bytes: int = BROADCAST_BYTES
    large_rows: int = 20_000_000

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty if the table has never been written."""
        return self._rows(self.last_commit())

    def history(self) -> DataFrame:
        """Return all commits."""
        return read_folder(self.spark, f"{self.path}/history", HISTORY_SCHEMA)

    def last_commit(self) -> Commit | None:
        """Return the latest commit. Versions are contiguous, so an exponential search avoids listing the history."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        n_commits = bisect_left(range(upper_bound), True, key=is_missing)
        return self._commit_at(n_commits - 1) if n_commits else None

    def create(self, df: DataFrame) -> Commit:
        """Create the table from ``df`` if it does not already exist."""
        return self.last_commit() or self.overwrite(df)

    def overwrite(self, df: DataFrame) -> Commit:
        """Replace all rows. If the table has a key, it must be unique in ``df``."""
        previous_commit = self.last_commit()
        folder, write_metrics = self._write(
            self._with_own_types(df).select(*self._columns)
        )
        return self._commit(
            previous_commit,
            "WRITE",
            [folder],
            {"numOutputRows": write_metrics["rows"], "numRows": write_metrics["rows"]},
        )

    def delete(self, condition: Column) -> Commit:
        """Delete the rows that match ``condition``. Rows for which it evaluates to null are retained."""
        previous_commit = self.last_commit()
        should_delete = condition.eqNullSafe(True)
        folder, write_metrics = self._write(
            self._rows(previous_commit),
            measures={"deleted": count_if(should_delete)},
            keep=~should_delete,
        )
        metrics = {
            "numDeletedRows": write_metrics["deleted"],
            "numRows": write_metrics["rows"],
        }
        return self._commit(previous_commit, "DELETE", [folder], metrics)

    def merge(
        self,
        source_df: DataFrame,
        tie_break: Sequence[str] = (),
        replay_key: str | None = None,
    ) -> Commit:
        """Upsert ``source_df``: insert new keys, and update existing rows only if the source row is strictly newer.

        The source is deduplicated to the latest row per key by ``order``, then ``tie_break``. Rows with a null key are
        ignored. A replay of the last merge, identified by ``replay_key``, returns the original commit.
        """
        if not self.key or not self.order:
            raise ValueError("A table needs a key and an order to be merged into")
        source_df = self._with_own_types(source_df).dropna(subset=list(self.key))
        previous_commit = self.last_commit()
        is_replay = (
            previous_commit and replay_key and previous_commit.replay_key == replay_key
        )
        if (
            previous_commit
            and not is_replay
            and len(previous_commit.folders) > self.max_merges
        ):
            previous_commit = self.compact()

        folders, n_rows = (
            (previous_commit.folders, previous_commit.count("numRows"))
            if previous_commit
            else ([], 0)
        )
        target_df = self._scan(folders)
        source_keys_df = source_df.select(*self.key)
        if n_rows >= self.large_rows and can_broadcast(source_keys_df):
            target_df = target_df.join(
                broadcast(source_keys_df), list(self.key), "left_semi"
            )
        changes_df = self._changes(source_df, tie_break, target_df)
        metric_exprs = {
            "inserted": count_if("_is_new"),
            "key_bytes": estimate_broadcast_size(self.key),
        }
        folder, write_metrics = self._write(
            changes_df, measures=metric_exprs, drop=["_is_new"]
        )
        # Return only after the write: a stream saves its state as the batch is computed, so replays must compute it too.
        if is_replay and not write_metrics["rows"]:
            return (
                previous_commit
                if previous_commit.operation == "MERGE"
                else self._commit_at(previous_commit.commit_version - 1)
            )
        metrics = {
            "numTargetRowsUpdated": write_metrics["rows"] - write_metrics["inserted"],
            "numTargetRowsInserted": write_metrics["inserted"],
            "numRows": n_rows + write_metrics["inserted"],
        }
        pending_bytes = (
            (previous_commit.pending_bytes or 0) + write_metrics["key_bytes"]
            if folders
            else 0
        )
        folders = [*folders, folder] if write_metrics["rows"] else folders
        commit = self._commit(
            previous_commit, "MERGE", folders, metrics, replay_key, pending_bytes
        )
        if pending_bytes > self.max_pending_bytes:
            self.compact(replay_key)
        return commit

    def compact(self, replay_key: str | None = None) -> Commit:
        """Compact the current snapshot into one folder. ``replay_key`` identifies the merge that triggered it."""
        previous_commit = self.last_commit()
        folder, write_metrics = self._write(self._rows(previous_commit))
        return self._commit(
            previous_commit,
            "OPTIMIZE",
            [folder],
            {"numRows": write_metrics["rows"]},
            replay_key,
        )

    def superseded_folders(self) -> DataFrame:
        """Return each ``folder`` used only by earlier versions, which a retention job may delete once it has no readers."""
        current_commit = self.last_commit()
        earlier_commits_df = self.history().where(
            col("commit_version")
            < (current_commit.commit_version if current_commit else 0)
        )
        unused_folders = array_except(
            "folders", lit(current_commit.folders if current_commit else [])
        )
        folders_df = earlier_commits_df.select(
            explode(unused_folders).alias("folder")
        ).distinct()
        return folders_df.select(concat(lit(f"{self.path}/"), "folder").alias("folder"))

    @property
    def _columns(self) -> list[str]:
        return as_struct(self.schema).names

    def _with_own_types(self, df: DataFrame) -> DataFrame:
        """Cast columns to the table schema. A folder with mismatched types would commit but be unreadable."""
        return df.withColumns(
            {
                field.name: df[field.name].cast(field.dataType)
                for field in as_struct(self.schema)
            }
        )

    def _changes(
        self, source_df: DataFrame, tie_break: Sequence[str], target_df: DataFrame
    ) -> DataFrame:
        """Find the source rows to upsert in a single aggregation, reading only the target's key and order columns."""
        candidates_df = source_df.select(
            *self.key,
            struct(*self.order, *tie_break).alias("_rank"),
            struct(*(name for name in self._columns if name not in self.key)).alias(
                "_row"
            ),
        )
        target_versions_df = target_df.select(
            *self.key, struct(*self.order).alias("_held")
        )
        return (
            candidates_df.unionByName(target_versions_df, allowMissingColumns=True)
            .groupBy(*self.key)
            .agg(max_by("_row", "_rank").alias("_row"), F.max("_held").alias("_held"))
            .where(col("_row").isNotNull())
            .select(*self.key, "_row.*", "_held")
            .where(col("_held").isNull() | (struct(*self.order) > col("_held")))
            .select(*self._columns, col("_held").isNull().alias("_is_new"))
        )

    def _rows(self, commit: Commit | None) -> DataFrame:
        folders = commit.folders if commit else []
        base_df = self._scan(folders[:1])
        if len(folders) <= 1:
            return base_df
        deltas_df = self._scan(folders[1:])
        latest_df = (
            deltas_df
            if len(folders) == 2
            else get_latest_per_key(deltas_df, self.key, self.order)
        )
        keys_df = deltas_df.select(*self.key)
        should_broadcast = (
            commit.pending_bytes is not None
            and commit.pending_bytes <= self.max_pending_bytes
        )
        return latest_df.unionByName(
            base_df.join(
                broadcast(keys_df) if should_broadcast else keys_df,
                list(self.key),
                "left_anti",
            )
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _write(self, df: DataFrame, **options: Any) -> tuple[str, dict[str, int]]:
        folder = f"data/{uuid.uuid4().hex}"
        return folder, write_folder(
            df, f"{self.path}/{folder}", mode="error", **options
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/history/{version:020}.parquet"

    def _commit_at(self, version: int) -> Commit:
        return Commit(**read_record(self.spark, self._commit_path(version)))

    def _commit(
        self,
        previous_commit: Commit | None,
        operation: str,
        folders: list[str],
        metrics: Mapping[str, int],
        replay_key: str | None = None,
        pending_bytes: int = 0,
    ) -> Commit:
        version = previous_commit.commit_version + 1 if previous_commit else 0
        operation_metrics = {name: str(value) for name, value in metrics.items()}
        commit = Commit(
            self.table_id,
            version,
            utc_now(),
            operation,
            operation_metrics,
            folders,
            replay_key,
            pending_bytes,
        )
        write_record(
            self.spark,
            self._commit_path(version),
            HISTORY_SCHEMA,
            asdict(commit),
            replace=False,
        )
        return commit
