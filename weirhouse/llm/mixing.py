"""Curriculum data mixing with source weights that vary over training.

A schedule defines a source's weight at evenly spaced points from the start of training (0) to the end (1), with linear
interpolation in between. Its integral is the source's share of the mix, and its integral up to a given time is the
cumulative demand for that source's tokens. Documents follow the same seeded order in every epoch, and each is
scheduled at the time when cumulative demand reaches its midpoint token.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from weirhouse.functions.binding import let
from weirhouse.llm.tables import join_column, get_temp_column_names
from weirhouse.llm.text import indices
from weirhouse.session import task_count
from weirhouse.sources.workspace import store

# Running totals are computed per slice and offset by the slice totals, so no task has to hold an entire source.
_SLICES_PER_TASK = 4


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]], source_col: str = "source"
) -> DataFrame:
    """Assign ``schedules`` to sources round-robin, in code point order with the null source last."""
    sources = docs.select(col(source_col).alias("source")).distinct()
    schedule_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(schedules)
    return sources.withColumn(
        "weights",
        lit([[float(weight) for weight in weights] for weights in schedules])[
            schedule_index
        ],
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    identity: Sequence[str] = ("doc_id",),
    size_col: str = "size",
    source_col: str = "source",
) -> DataFrame:
    """Add ``source_size``, the source's token ``target`` and each document's training ``positions``.

    ``schedules`` has one row per source, with a ``source`` column and a ``weights`` array. The token budget is
    ``budget`` times the total corpus size. Each target is capped at ``max_epochs`` times the source's size, and the
    excess is redistributed to the other sources by weight. Documents are never split, so a source deviates from its
    target by at most half a document.

    The null source is treated like any other, and sources without a schedule are not sampled. Documents with a zero or
    null size get no positions. Ordering depends only on ``seed`` and the ``identity`` columns; duplicate rows are
    separate, adjacent documents. Empty input returns no rows; existing columns with the output names are overwritten.
    """
    size = greatest(col(size_col).cast("long"), lit(0))
    sort_hash = xxhash64(lit(seed), *identity)
    slice_width = 2.0**64 / (_SLICES_PER_TASK * task_count(docs.sparkSession))
    slice_key = struct(
        col(source_col).alias("source"), floor(sort_hash / slice_width).alias("slice")
    )

    slice_totals, _ = store(
        docs.groupBy(slice_key.alias("place")).agg(F.sum(size).alias("size"))
    )
    source_sizes = slice_totals.groupBy(col("place.source").alias("name")).agg(
        F.sum("size").alias("source_size")
    )
    targets = _compute_token_targets(source_sizes, schedules, budget, max_epochs)
    start_offset = F.sum("size").over(
        Window.partitionBy("place.source").orderBy("place.slice")
    ) - col("size")
    slice_offsets = slice_totals.withColumn("start", start_offset).join(
        targets, col("place.source").eqNullSafe(col("name"))
    )

    allocation_col, midpoint_col = get_temp_column_names(docs, 2)
    allocations = slice_offsets.select(
        "place", struct("start", "source_size", "target", "weights", "demand")
    )
    running_window = (
        Window.partitionBy(slice_key)
        .orderBy(sort_hash, size)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_midpoints = join_column(
        docs, slice_key, allocations, allocation_col
    ).withColumn(midpoint_col, F.sum(size).over(running_window) - size / 2)

    allocation = col(allocation_col)
    token_offsets = array(
        *(
            allocation["start"] + col(midpoint_col) + epoch * allocation["source_size"]
            for epoch in range(max_epochs)
        )
    )
    selected_offsets = F.filter(
        token_offsets, lambda offset: (size > 0) & (offset < allocation["target"])
    )
    positions = transform(
        selected_offsets,
        lambda offset: _inverse_cdf(offset / allocation["target"], allocation),
    )
    columns = {
        "source_size": allocation["source_size"],
        "target": allocation["target"],
        "positions": positions,
    }
    return with_midpoints.withColumns(columns).drop(allocation_col, midpoint_col)


def build_training_order(
    plan: DataFrame, identity: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Explode the plan to one row per document and ``epoch``, range-partitioned and sorted by ``position``."""
    epoch_col, position_col = get_temp_column_names(plan, 2)
    exploded = plan.select("*", posexplode("positions").alias(epoch_col, position_col))
    exploded = exploded.withColumns(
        {"epoch": col(epoch_col), "position": col(position_col)}
    ).drop("positions", epoch_col, position_col)
    sort_cols = ["position", *identity]
    return exploded.repartitionByRange(
        task_count(plan.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)


def _compute_token_targets(
    source_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Integrate the schedules and allocate the token budget. The unpartitioned windows see only one row per source."""
    clamped_weights = transform(
        "weights", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    constant_weights = array_repeat(coalesce(get(clamped_weights, 0), lit(0.0)), 2)
    scheduled = source_sizes.join(
        schedules.select("source", "weights"),
        col("name").eqNullSafe(col("source")),
        "left",
    )
    scheduled = scheduled.withColumn(
        "weights",
        when(F.size(clamped_weights) > 1, clamped_weights).otherwise(constant_weights),
    )
    scheduled = scheduled.withColumn("demand", _cumulative_integral(col("weights")))

    # Water-filling: sources saturate in order of capacity per unit weight. Assuming all preceding sources are saturated
    # gives a level (tokens per unit weight) for the rest, and the maximum level is the one that exhausts the budget.
    weight = element_at("demand", -1)
    capacity = col("source_size") * max_epochs
    saturation_order = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "name"
    )
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_tokens = F.sum("source_size").over(full_window) * float(
        budget
    ) - coalesce(F.sum(capacity).over(preceding_window), lit(0))
    remaining_weight = F.sum(weight).over(full_window) - coalesce(
        F.sum(weight).over(preceding_window), lit(0.0)
    )
    with_levels = scheduled.withColumn(
        "level", when(weight > 0, try_divide(remaining_tokens, remaining_weight))
    )
    return with_levels.withColumn(
        "target",
        least(capacity, coalesce(F.max("level").over(full_window), lit(0.0)) * weight),
    )


def _cumulative_integral(weights: Column) -> Column:
    """Return the cumulative trapezoidal integral of a schedule at each of its points."""
    n_segments = F.size(weights) - 1

    def append_area(acc: Column, index: Column) -> Column:
        return array_append(
            acc, acc[index] + (weights[index] + weights[index + 1]) / 2 / n_segments
        )

    return aggregate(indices(n_segments), array(lit(0.0)), append_area)


def _inverse_cdf(fraction: Column, allocation: Column) -> Column:
    """Return the time at which a source's cumulative demand (piecewise quadratic) reaches ``fraction`` of its total."""
    weights = allocation["weights"]
    demand = allocation["demand"]
    n_segments = F.size(weights) - 1
    target_demand = fraction * element_at(demand, -1)

    def solve_in_segment(segment: Column) -> Column:
        residual = (target_demand - demand[segment]) * n_segments
        start_weight = weights[segment]
        slope = weights[segment + 1] - weights[segment]
        sqrt_discriminant = sqrt(
            greatest(start_weight * start_weight + 2 * slope * residual, lit(0.0))
        )
        return (
            segment + 2 * residual / (start_weight + sqrt_discriminant)
        ) / n_segments

    return let(
        F.size(F.filter(demand, lambda cumulative: cumulative < target_demand)) - 1,
        solve_in_segment,
    )
