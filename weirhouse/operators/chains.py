"""Traverse arbitrarily long chains of linked rows, using a number of joins logarithmic in the chain length."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from weirhouse.sources.workspace import checkpoint, store

# Number of joins between saved results. With three joins, each pass quadruples the distance covered.
_HOPS_PER_PASS = 3
# A checkpoint retains Spark's size estimate, which self-joins inflate until multiplying it stalls the planner.
# Writing the result as a table every few passes resets the estimate to a known size.
_PASSES_PER_MATERIALIZATION = 5

Combine = Callable[[Column, Column], Column]


def fold_chains(links: DataFrame, combine: Combine) -> DataFrame:
    """Fold ``value`` along the chain that starts at each row of ``links(node, next, value)``.

    ``node`` must be unique and non-null. A chain ends where ``next`` is null or dangling. ``combine(left, right)``
    must be associative. Returns ``(node, value)``, with a null value if the chain reaches a cycle.

    Uses pointer jumping: each row takes its successor's pointer and combines their values. Only unresolved rows are
    rewritten, and if a pass resolves none, all remaining rows must lead into cycles.
    """
    # Resolved rows join to themselves, because null join keys would all be shuffled to one partition.
    join_condition = expr("coalesce(next, node) = far_node")
    has_successor = expr("next = far_node")
    hop_columns = [
        col("node"),
        when(has_successor, col("far_next")).alias("next"),
        when(has_successor, combine(col("value"), col("far_value")))
        .otherwise(col("value"))
        .alias("value"),
    ]

    resolved_dfs = []
    unresolved_df = links
    all_nodes_df = links
    while True:
        successors_df = all_nodes_df.selectExpr(
            "node AS far_node", "next AS far_next", "value AS far_value"
        )
        for _ in range(_HOPS_PER_PASS):
            unresolved_df = unresolved_df.join(
                successors_df, join_condition, "left"
            ).select(hop_columns)
        save = (
            checkpoint
            if (len(resolved_dfs) + 1) % _PASSES_PER_MATERIALIZATION
            else store
        )
        updated_df, counts = save(unresolved_df, unfinished=count("next"))
        all_nodes_df = reduce(DataFrame.union, [*resolved_dfs, updated_df])
        if counts["unfinished"] in (0, counts["rows"]):
            return all_nodes_df.selectExpr(
                "node", "IF(next IS NULL, value, NULL) AS value"
            )
        resolved_dfs.append(updated_df.where("next IS NULL"))
        unresolved_df = updated_df.where("next IS NOT NULL")


def find_nodes_reaching_cycles(links: DataFrame) -> DataFrame:
    """Return each ``node`` of ``links(node, next)`` whose chain reaches a cycle."""
    folded_df = fold_chains(
        links.select("node", "next", lit(True).alias("value")),
        lambda left, right: right,
    )
    return folded_df.where("value IS NULL").select("node")
