"""Per-key aggregations and joins that stay parallel under data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from weirhouse.session import task_count

# Keys with fewer rows than this session setting are not worth splitting across tasks.
HOT_KEY_ROWS_SETTING = "spark.weirhouse.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
_SAMPLES_PER_HOT_KEY = 100
_SALTS_PER_TASK = 4
_MAX_SALTS = 1024
# A window buffers its group in addition to the task's sorted rows, so groups must stay well below the rows per task.
_WINDOW_STRICTNESS = 4


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Each task pre-aggregates to one row per key, which avoids skew."""
    values = struct(*(name for name in rows.columns if name not in key))
    latest = rows.groupBy(*key).agg(max_by(values, struct(*order)).alias("_newest"))
    return latest.select(*key, "_newest.*").select(*rows.columns)


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], row_weight: int = 1, strictness: int = 1
) -> Column | None:
    """Return a predicate matching keys with more than the average rows per task, or None if there are none.

    Counts are estimated from a sample of the key columns. A bad estimate affects performance, never results.
    There cannot be more hot keys than tasks, which bounds what is collected to the driver. ``row_weight`` is the cost
    of a row relative to an ordinary one. A ``strictness`` of n divides the threshold by n and allows n times as many
    hot keys.
    """
    spark = rows.sparkSession
    max_hot_keys = task_count(spark) * strictness
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))) / (
        row_weight * strictness
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)

    sample = rows.sample(fraction, seed=0).select(xxhash64(*key).alias("digest"))
    candidates = (
        sample.rollup("digest").count().where(col("count") > min_rows * fraction)
    )
    key_counts = dict(
        candidates.orderBy(desc("count")).limit(max_hot_keys + 1).collect()
    )
    threshold = key_counts.pop(None, 0) / max_hot_keys
    hot_hashes = [
        key_hash for key_hash, count in key_counts.items() if count > threshold
    ]
    return xxhash64(*key).isin(hot_hashes) if hot_hashes else None


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and an aggregate
    on the join key needs no further shuffle. Adding the key's hash to the join key forces that shuffle, unless the
    aggregate is small enough to broadcast.
    """
    key_hash = xxhash64(*key)
    joined = rows.withColumn("_digest", key_hash).join(
        aggregated.withColumn("_digest", key_hash), [*key, "_digest"], how
    )
    return joined.drop("_digest")


def with_group_totals(
    rows: DataFrame,
    key: Sequence[str],
    totals: Mapping[str, Column],
    *,
    spread_by: Sequence[str],
    having: Column | None = None,
    hot_keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add the group aggregates in ``totals`` to each row, and keep the groups that satisfy ``having``.

    A window would process each group in a single task. Instead, rows are salted by ``spread_by``, and each group's
    totals are replicated for the salts it contains and joined back on key and salt. Rows with a null key are dropped.

    When most groups are tiny, shuffling the totals costs as much as shuffling the rows. To avoid that, pass
    ``hot_keys_from``, a cheap-to-scan table with roughly the same keys as ``rows``. Only its hot keys are salted and
    the rest use a window, so each of ``totals`` must be a single, non-distinct aggregate.
    """
    if hot_keys_from is not None:
        is_hot = find_hot_keys(hot_keys_from, key, strictness=_WINDOW_STRICTNESS)
        with_totals = _add_salted_window_totals(rows, key, totals, spread_by, is_hot)
        return with_totals if having is None else with_totals.where(having)

    n_salts = min(_SALTS_PER_TASK * task_count(rows.sparkSession), _MAX_SALTS)
    # The salt is non-nullable so that Spark infers no null filter and both branches can reuse the same shuffles.
    salted = rows.withColumn(
        "_salt", coalesce(pmod(xxhash64(*spread_by), lit(n_salts)), lit(0))
    )
    aggregates = (total.alias(name) for name, total in totals.items())
    group_totals = salted.groupBy(*key).agg(
        *aggregates, collect_set("_salt").alias("_salt")
    )
    totals_per_salt = (
        group_totals if having is None else group_totals.where(having)
    ).withColumn("_salt", explode("_salt"))
    return salted.join(totals_per_salt, [*key, "_salt"]).select(*rows.columns, *totals)


def _add_salted_window_totals(
    rows: DataFrame,
    key: Sequence[str],
    totals: Mapping[str, Column],
    spread_by: Sequence[str],
    is_hot: Column | None,
) -> DataFrame:
    """Add ``totals`` with a single shuffle of the rows, salting hot keys by ``spread_by``."""
    for name in key:
        rows = rows.where(col(name).isNotNull())
    salt_cols = [] if is_hot is None else [when(is_hot, xxhash64(*spread_by))]
    window = Window.partitionBy(*key, *salt_cols)
    windowed = rows.withColumns(
        {name: total.over(window) for name, total in totals.items()}
    )
    if is_hot is None:
        return windowed

    # Safe to broadcast: one row per hot key, so at most a few per task regardless of input size.
    hot_totals = (
        rows.where(is_hot)
        .groupBy(*key)
        .agg(*(total.alias(f"_hot_{name}") for name, total in totals.items()))
    )
    total_cols = (
        when(is_hot, col(f"_hot_{name}")).otherwise(col(name)).alias(name)
        for name in totals
    )
    return windowed.join(broadcast(hot_totals), list(key), "left").select(
        *rows.columns, *total_cols
    )
