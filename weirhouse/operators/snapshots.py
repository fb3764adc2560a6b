"""Snapshot diffs, SCD Type 2 validity periods and incrementally refreshed daily summaries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, lit, struct, when

from weirhouse.functions.paths import SUCCESS_MARKER
from weirhouse.operators.timelines import group_consecutive_rows
from weirhouse.sources.storage import exists, write_folder


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str], compared: Sequence[str]
) -> DataFrame:
    """Return the keys that were ``inserted``, ``deleted`` or ``updated`` between ``old_df`` and ``new_df``.

    Keys must be unique in each snapshot. For updates, ``changed_columns`` lists the ``compared`` columns that differ.
    """
    before, after = col("_before"), col("_after")
    joined_df = old_df.select(*key, struct(*compared).alias("_before")).join(
        new_df.select(*key, struct(*compared).alias("_after")), list(key), "full"
    )
    change_type = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_names = (
        when(~before[name].eqNullSafe(after[name]), name) for name in sorted(compared)
    )
    changed_columns = when(change_type == "updated", concat_ws(", ", *changed_names))
    return joined_df.where(~before.eqNullSafe(after)).select(
        *key, change_type.alias("change"), changed_columns.alias("changed_columns")
    )


def validity_periods(
    rows: DataFrame, key: str, value: str, order: Sequence[str]
) -> DataFrame:
    """Return the SCD Type 2 history of ``value`` per key, with each version's validity period and record count.

    ``order`` lists the timestamp column first, followed by the columns that identify a record.
    """
    periods_df = group_consecutive_rows(
        rows.where(col(key).isNotNull()), [key], order, value
    )
    time_column = order[0]
    return periods_df.select(
        key,
        col("stretch_no").cast("int").alias("version_no"),
        value,
        col("first")[time_column].alias("valid_from"),
        col("next")[time_column].alias("valid_to"),
        col("n_rows").alias("n_records"),
    )


@dataclass(frozen=True)
class DailySummary:
    """A summary table at ``path``, partitioned by the date column ``day`` so that individual days can be refreshed.

    ``summarize`` must process each day independently. The ``refreshed`` column flags the days that were overwritten.
    """

    path: str
    day: str
    summarize: Callable[[DataFrame], DataFrame]

    def create(self, rows: DataFrame) -> None:
        """Write the summary of ``rows``, unless a complete summary already exists."""
        if not exists(rows.sparkSession, f"{self.path}/{SUCCESS_MARKER}"):
            summary_df = self.summarize(rows).withColumn("refreshed", lit(False))
            write_folder(
                summary_df, self.path, partition_by=[self.day], small_partitions=True
            )

    def refresh(self, rows: DataFrame, arrivals: DataFrame) -> None:
        """Recompute the days present in ``arrivals`` from the full dataset ``rows``, overwriting only those partitions."""
        # Safe to broadcast at any data volume: there are fewer than four million dates with four-digit years.
        affected_days_df = broadcast(arrivals.select(self.day).distinct())
        summary_df = self.summarize(
            rows.join(affected_days_df, self.day, "left_semi")
        ).withColumn("refreshed", lit(True))
        write_folder(
            summary_df,
            self.path,
            mode="overwrite_partitions",
            partition_by=[self.day],
            small_partitions=True,
        )
