"""Batch loads. Each load is a callable that writes a flow's DataFrame and returns row count metrics."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, lit, when
from pyspark.sql.types import StructType

from weirhouse.functions.errors import NO_ERRORS, NO_STRATEGY
from weirhouse.operators.flows import Transform, apply_transforms
from weirhouse.operators.stored_tables import StoredTable
from weirhouse.session import run_concurrently
from weirhouse.sources.run_log import Outcome
from weirhouse.sources.storage import WriteMode, column_names, read_folder, write_folder

BatchLoad = Callable[[DataFrame], Outcome]
# Parses a string column into a typed value, returning null for invalid input.
Parser = Callable[[Column], Column]


def write_to(
    path: str,
    mode: WriteMode = "overwrite",
    partition_by: Sequence[str] = (),
    schema: StructType | None = None,
) -> BatchLoad:
    """Return a load that writes all rows to a Parquet folder, selecting only the columns in ``schema`` if given.

    A failed write leaves no partial output.
    """
    columns = ["*"] if schema is None else column_names(schema)

    def load(rows: DataFrame) -> Outcome:
        write_metrics = write_folder(
            rows.select(*columns), path, mode=mode, partition_by=partition_by
        )
        return Outcome({"rowsWritten": write_metrics["rows"]})

    return load


def merge_into(
    table: StoredTable, tie_break: Sequence[str] = (), replay_key: str | None = None
) -> BatchLoad:
    """Return a load that upserts into a stored table and reports the updated, inserted and total row counts."""

    def load(rows: DataFrame) -> Outcome:
        commit = table.merge(rows, tie_break, replay_key)
        n_updated = commit.count("numTargetRowsUpdated")
        n_inserted = commit.count("numTargetRowsInserted")
        counts = {
            "numRowsUpdated": n_updated,
            "numRowsInserted": n_inserted,
            "numRows": commit.count("numRows"),
        }
        return Outcome({"rowsWritten": n_updated + n_inserted, **counts})

    return load


def format_rejection_report(n_rejected: int, description: str, path: str) -> str:
    """Format the count and location of rejected input as a validation report, for a run log entry's data error."""
    if not n_rejected:
        return NO_ERRORS
    return json.dumps(
        [{"message": f"{n_rejected} {description} are kept under {path}", "files": []}]
    )


@dataclass(frozen=True)
class TypedLoad:
    """Deduplicate rows, apply ``parsers``, and write the ``columns`` of the rows that parse successfully.

    If ``errors`` is set, rejected rows are written there unchanged, with a ``reason`` listing the invalid columns.
    """

    trusted: str
    columns: Sequence[str]
    parsers: Mapping[str, Parser]
    errors: str | None = None
    partition_by: Sequence[str] = ()

    def __call__(self, rows: DataFrame) -> Outcome:
        if self.errors is None:
            return Outcome(self._write_accepted(rows))
        write_jobs = [
            partial(self._write_accepted, rows),
            partial(self._write_rejected, rows),
        ]
        counts, _ = run_concurrently(rows.sparkSession, write_jobs)
        return Outcome(
            counts,
            format_rejection_report(
                counts["rowsRejected"], "rejected rows", self.errors
            ),
        )

    def _write_accepted(self, rows: DataFrame) -> dict[str, int]:
        deduplicated_df = rows.groupBy(*self.columns).agg(count("*").alias("_n_copies"))
        parsed_df = deduplicated_df.withColumns(
            {name: parse(col(name)) for name, parse in self.parsers.items()}
        )
        failure_counts = {
            f"bad_{name}": count_if(col(name).isNull()) for name in self.parsers
        }
        write_metrics = write_folder(
            parsed_df,
            self.trusted,
            partition_by=self.partition_by,
            measures={
                "read": coalesce(F.sum("_n_copies"), lit(0)),
                "distinct": count("_n_copies"),
                **failure_counts,
            },
            keep=reduce(and_, (col(name).isNotNull() for name in self.parsers)),
            drop=["_n_copies"],
        )
        return {
            "rowsRead": write_metrics["read"],
            "rowsRepeated": write_metrics["read"] - write_metrics["distinct"],
            "rowsRejected": write_metrics["distinct"] - write_metrics["rows"],
            "rowsWritten": write_metrics["rows"],
            **{name: write_metrics[name] for name in failure_counts},
        }

    def _write_rejected(self, rows: DataFrame) -> dict[str, int]:
        invalid_columns = (
            when(parse(col(name)).isNull(), name)
            for name, parse in self.parsers.items()
        )
        rejected_df = rows.withColumn(
            "reason", concat_ws(", ", *invalid_columns)
        ).where(col("reason") != "")
        return write_folder(rejected_df.distinct(), self.errors)


@dataclass(frozen=True)
class StrategyLoad:
    """Load a multi-entity feed, applying each entity's registered transforms and writing to a folder named after it.

    Rows whose ``entity_column`` matches no strategy are written to ``errors``, with the reason in ``error``.
    """

    trusted: str
    errors: str
    entity_column: str
    strategies: Mapping[str, Sequence[Transform]]

    def __call__(self, rows: DataFrame) -> Outcome:
        write_jobs = [
            partial(write_folder, df, path) for path, df in self._parts(rows).items()
        ]
        *loaded_counts, n_rejected = (
            write_metrics["rows"]
            for write_metrics in run_concurrently(rows.sparkSession, write_jobs)
        )
        counts = {"rowsWritten": sum(loaded_counts), "rowsRejected": n_rejected}
        return Outcome(
            counts,
            format_rejection_report(n_rejected, "rows without a strategy", self.errors),
        )

    def strategy(self, entity: str) -> Sequence[Transform]:
        """Return the transforms registered for an entity, or raise ValueError if it is not registered."""
        if entity not in self.strategies:
            raise ValueError(NO_STRATEGY + entity)
        return self.strategies[entity]

    def read_back(self, rows: DataFrame) -> DataFrame:
        """Read and union all outputs written by loading ``rows``, filling missing columns with null."""
        output_dfs = (
            read_folder(rows.sparkSession, path, df.schema)
            for path, df in self._parts(rows).items()
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), output_dfs
        )

    def _parts(self, rows: DataFrame) -> dict[str, DataFrame]:
        entity = col(self.entity_column)
        dfs_by_path = {
            f"{self.trusted}/{name}": apply_transforms(
                rows.where(entity == name), self.strategy(name)
            )
            for name in self.strategies
        }
        unmatched_df = rows.where(entity.isNull() | ~entity.isin(*self.strategies))
        return {
            **dfs_by_path,
            self.errors: unmatched_df.withColumn(
                "error", concat_ws("", lit(NO_STRATEGY), entity)
            ),
        }
