"""Mine candidate frequent itemsets of bounded size from baskets of any width.

FP-growth enumerates every subset of a frequent itemset, so its cost can grow exponentially with basket width. It is
used only for narrow baskets, while wide baskets are mined level-wise. The minimum support is split between the two
partitions, so an itemset that is infrequent in both is also infrequent globally (Savasere et al., 1995).
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    posexplode,
    size,
    sort_array,
)

from weirhouse.llm.tables import broadcast_if_small
from weirhouse.session import task_count
from weirhouse.sources.workspace import store


def find_candidate_itemsets(
    baskets: DataFrame, min_count: int, max_items: int, max_narrow_size: int = 10
) -> DataFrame:
    """Return every itemset of up to ``max_items`` items that occurs in at least ``min_count`` baskets.

    The input ``items`` arrays must not contain duplicates. Each itemset is returned once, as a sorted array. If any
    basket has more than ``max_narrow_size`` items, the result may also include itemsets with support as low as half of
    ``min_count``. Empty input returns no itemsets.
    """
    is_wide = size("items") > max_narrow_size
    baskets, metrics = store(
        baskets.select(sort_array("items").alias("items")), wide=count_if(is_wide)
    )
    n_wide = metrics["wide"]
    n_narrow = metrics["rows"] - metrics["wide"]
    wide_threshold = min(n_wide, min_count // 2)

    candidate_dfs = []
    if n_narrow >= min_count - wide_threshold:
        candidate_dfs.append(
            _mine_fp_growth(
                baskets.where(~is_wide),
                (min_count - wide_threshold - 0.5) / n_narrow,
                max_items,
            )
        )
    if n_wide > wide_threshold:
        candidate_dfs += _mine_levelwise(
            baskets.where(is_wide), wide_threshold + 1, max_items
        )
    return reduce(DataFrame.union, candidate_dfs, baskets.limit(0)).distinct()


def _mine_fp_growth(
    baskets: DataFrame, min_support: float, max_items: int
) -> DataFrame:
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=task_count(baskets.sparkSession)
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.where(size("items") <= max_items)
    return itemsets.select(sort_array("items").alias("items"))


def _mine_levelwise(
    baskets: DataFrame, min_count: int, max_items: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of each size, extending the previous level with remaining basket items (``rest``)."""
    basket_counts, _ = store(baskets.groupBy(col("items").alias("rest")).count())
    prefixes = basket_counts.withColumn("items", F.slice("rest", 1, 0))
    for _ in range(max_items):
        candidates = prefixes.select(
            "*", posexplode("rest").alias("at", "item")
        ).select(
            concat("items", array("item")).alias("items"),
            F.slice("rest", col("at") + 2, size("rest")).alias("rest"),
            "count",
        )
        support_counts = candidates.groupBy("items").agg(
            F.sum("count").alias("support")
        )
        frequent_itemsets = broadcast_if_small(
            support_counts.where(col("support") >= min_count).select("items")
        )
        yield frequent_itemsets
        prefixes = candidates.join(frequent_itemsets, "items", "left_semi")
