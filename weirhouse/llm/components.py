"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from weirhouse.operators.groups import with_group_totals
from weirhouse.sources.workspace import store


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Given pairs of ids, return ``(id, component)`` for every id except the smallest in each component.

    The number of iterations is logarithmic in component size, regardless of diameter. Each iteration is materialised,
    and no task collects a node's adjacency list. The result can be passed back in with additional edges.
    """
    src, dst = col("one"), col("other")
    edges = (
        id_pairs.toDF("one", "other")
        .where(src != dst)
        .select(greatest(src, dst), least(src, dst))
    )
    while True:
        edges, _ = store(_small_star(_large_star(edges.toDF("node", "neighbour"))))
        if _is_star_forest(edges):
            return edges.toDF("id", "component")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return edges.select(inline(array(struct("node", "neighbour"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges, ["node"], {"least": F.min("neighbour")}, spread_by=["neighbour"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood. Edges point from larger to smaller."""
    larger_neighbours = _with_min_neighbour(_symmetrise_edges(edges)).where(
        col("neighbour") > col("node")
    )
    return larger_neighbours.select("neighbour", least("node", "least")).toDF(
        "node", "neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    src = when(col("neighbour") == col("least"), col("node")).otherwise(
        col("neighbour")
    )
    return (
        _with_min_neighbour(edges)
        .select(src, "least")
        .toDF("node", "neighbour")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return not node_stats.where(
        (col("degree") > 1) & (col("least") < col("node"))
    ).count()
