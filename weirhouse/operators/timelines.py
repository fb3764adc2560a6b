"""Skew-safe window functions that do not require all rows of a key to fit in a single task.

Non-skewed keys use a regular window. Rows of hot keys are range-partitioned into contiguous slices, and the
window is evaluated within each slice. Contributions from other slices are computed by applying the same window
to one partial aggregate per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from operator import add
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    expr,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from weirhouse.operators.groups import find_hot_keys
from weirhouse.session import task_count
from weirhouse.sources.workspace import store

WindowFunction = Callable[[str, WindowSpec], Column]

# Slices are hash-partitioned across tasks, so use several per task to balance the load.
_SLICES_PER_TASK = 3


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding or following rows with the same key.

    ``within`` computes the aggregate inside a slice, given the name of the value column. ``summarize`` reduces that
    column to one partial aggregate per slice, given the row positions, and ``across`` computes the aggregate over
    those partials. ``combine`` merges the within-slice and cross-slice results.
    """

    value: Column
    within: WindowFunction
    summarize: Callable[[str, Column], Column]
    across: WindowFunction
    combine: Callable[[Column, Column], Column]


def previous_non_null(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null ``value`` in the preceding rows."""

    def last_non_null_in_slice(name: str, position: Column) -> Column:
        return max_by(name, when(col(name).isNotNull(), position))

    return RunningAggregate(
        value, _last_before, last_non_null_in_slice, _last_before, coalesce
    )


def next_non_null(value: Column) -> RunningAggregate:
    """Build an aggregate for the first non-null ``value`` in the following rows."""

    def first_non_null_in_slice(name: str, position: Column) -> Column:
        return min_by(name, when(col(name).isNotNull(), position))

    return RunningAggregate(
        value, _first_after, first_non_null_in_slice, _first_after, coalesce
    )


def sum_before(value: Column) -> RunningAggregate:
    """Build an aggregate that sums an integer ``value`` over the preceding rows, or 0 if there are none."""
    return RunningAggregate(value, _sum_before, _sum_of_slice, _sum_before, add)


def sum_after(value: Column) -> RunningAggregate:
    """Build an aggregate that sums an integer ``value`` over the following rows, or 0 if there are none."""
    return RunningAggregate(value, _sum_after, _sum_of_slice, _sum_after, add)


def count_before() -> RunningAggregate:
    """Build an aggregate that counts the preceding rows. Duplicates count once, even if the timeline retains them."""
    return RunningAggregate(
        lit(1),
        lambda _, window: dense_rank().over(window) - 1,
        _sum_of_slice,
        _sum_before,
        add,
    )


def _last_before(name: str, window: WindowSpec) -> Column:
    return expr(f"lag(`{name}`) IGNORE NULLS").over(window)


def _first_after(name: str, window: WindowSpec) -> Column:
    return expr(f"lead(`{name}`) IGNORE NULLS").over(window)


def _sum_until(name: str, window: WindowSpec, frame_end: int) -> Column:
    return coalesce(
        F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, frame_end)),
        lit(0),
    )


def _sum_before(name: str, window: WindowSpec) -> Column:
    return _sum_until(name, window, -1)


def _sum_after(name: str, window: WindowSpec) -> Column:
    # Use total minus running sum: a frame from the next row to the partition end would be recomputed for every row.
    return _sum_until(name, window, Window.unboundedFollowing) - _sum_until(
        name, window, Window.currentRow
    )


def _sum_of_slice(name: str, position: Column) -> Column:
    return F.sum(name)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``key`` and sorted by ``order``. Rows that match on both are treated as duplicates."""

    key: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> Self:
        """Build a timeline from ``df``, detecting hot keys automatically."""
        return cls.split(df, key, order, find_hot_keys(df, key))

    @classmethod
    def split(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        is_hot_key: Column | None,
    ) -> Self:
        """Build a timeline using a ``find_hot_keys`` predicate, which may come from a cheaper DataFrame than ``df``.

        Hot keys are deduplicated here because range partitioning cannot split duplicates. Other keys retain their
        duplicates until ``distinct`` is called.
        """
        non_skewed_df = df if is_hot_key is None else df.where(~is_hot_key)
        # Repartition and sort up front so that the columns derived by scans are not included in the shuffle.
        non_skewed_df = non_skewed_df.repartition(*key).sortWithinPartitions(
            *key, *order
        )
        if is_hot_key is None:
            return cls(key, order, non_skewed_df)
        skewed_df = df.where(is_hot_key).distinct()
        partitioned_df = skewed_df.repartitionByRange(
            _SLICES_PER_TASK * task_count(df.sparkSession), *key, *order
        )
        # Materialize the slices because range boundaries are sampled and would change on recomputation.
        sliced_df, _ = store(partitioned_df.withColumn("_slice", spark_partition_id()))
        return cls(key, order, non_skewed_df, sliced_df)

    def distinct(self) -> Self:
        """Deduplicate on the key and order columns. Duplicates are adjacent, so no extra shuffle is needed."""
        window = Window.partitionBy(*self.key).orderBy(*self.order)
        flagged_df = self.ordinary.withColumn(
            "_is_first", rank().over(window) == row_number().over(window)
        )
        return replace(self, ordinary=flagged_df.where("_is_first").drop("_is_first"))

    def scan(self, **aggregates: RunningAggregate) -> Self:
        """Add a column for each running aggregate. All scans of a timeline share one shuffle and one sort."""
        value_cols = {name: agg.value for name, agg in aggregates.items()}
        non_skewed_df = self._scan_within(
            self.ordinary.withColumns(value_cols), self.key, aggregates
        )
        sliced_df = (
            None
            if self.sliced is None
            else self._scan_slices(self.sliced.withColumns(value_cols), aggregates)
        )
        return replace(self, ordinary=non_skewed_df, sliced=sliced_df)

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``. Subsequent scans only see the matching rows."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced_df)

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame, including the columns added by scans."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop("_slice"))
        )

    def _scan_within(
        self,
        df: DataFrame,
        key: Sequence[str],
        aggregates: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*key).orderBy(*self.order)
        return df.withColumns(
            {name: agg.within(name, window) for name, agg in aggregates.items()}
        )

    def _scan_slices(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        slice_key = [*self.key, "_slice"]
        position = struct(*self.order)
        window = Window.partitionBy(*self.key).orderBy("_slice")
        cross_slice_values = struct(
            *(agg.across(name, window).alias(name) for name, agg in aggregates.items())
        )
        cross_slice_df = (
            df.groupBy(*slice_key)
            .agg(
                *(
                    agg.summarize(name, position).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .select(
                struct(*slice_key).alias("_slice_key"),
                cross_slice_values.alias("_outside"),
            )
        )
        # Safe to broadcast: one row per slice plus one per hot key is a few rows per task, regardless of data size.
        return (
            self._scan_within(df, slice_key, aggregates)
            .join(broadcast(cross_slice_df), struct(*slice_key) == col("_slice_key"))
            .withColumns(
                {
                    name: agg.combine(col(name), col("_outside")[name])
                    for name, agg in aggregates.items()
                }
            )
            .drop("_slice_key", "_outside")
        )


def group_consecutive_rows(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Collapse each run of consecutive rows with the same key and ``value`` into one row (gaps and islands).

    Values are compared with null-safe equality. The output has the key columns, ``value``, a 1-based ``stretch_no``,
    ``n_rows`` excluding duplicates, and three structs of the order columns: the run's ``first`` and ``last`` rows,
    and the ``next`` row, which is null for the key's final run.
    """
    # Wrap the value in a struct to distinguish an adjacent row with a null value from no adjacent row.
    current_value = struct(value)
    position = struct(*order)
    is_start, is_end = (
        ~col(name).eqNullSafe(current_value)
        for name in ("_value_before", "_value_after")
    )
    start_position = when(is_start, position)
    start_rank = when(is_start, col("_rank"))
    return (
        Timeline.of(df.select(*key, *order, value), key, order)
        .scan(
            _value_before=previous_non_null(current_value),
            _value_after=next_non_null(current_value),
            _rank=count_before(),
        )
        .where(is_start | is_end)
        .scan(
            _first=previous_non_null(start_position),
            _rank_of_first=previous_non_null(start_rank),
            _n_closed=sum_before(is_end.cast("int")),
            next=next_non_null(position),
        )
        .where(is_end)
        .rows()
        .select(
            *key,
            value,
            (col("_n_closed") + 1).alias("stretch_no"),
            (col("_rank") - coalesce(start_rank, "_rank_of_first") + 1)
            .cast("bigint")
            .alias("n_rows"),
            coalesce(start_position, "_first").alias("first"),
            position.alias("last"),
            "next",
        )
    )
