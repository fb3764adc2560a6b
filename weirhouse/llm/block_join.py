"""A salted join that stays parallel when the join key is heavily skewed on either side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
)

from weirhouse.llm.tables import broadcast_if_small
from weirhouse.llm.text import indices
from weirhouse.session import task_count


def block_join(
    a: DataFrame, b: DataFrame, key: str, spread_by: str, block_rows: int = 2000
) -> DataFrame:
    """Join two DataFrames on ``key``, aliased as ``a`` and ``b``. Both are read twice, so materialise them first.

    When a side has more than ``block_rows`` rows for a key, they are salted into blocks by hashing ``spread_by``, at
    most one block per task, and each pair of blocks is joined independently. Adaptive query execution is not enough:
    it detects skew by byte size, so it misses keys whose rows are small but produce many or expensive pairs.
    """

    def count_blocks(side: str) -> Column:
        required_blocks = ceil(count_if(col("_side") == side) / block_rows)
        return (
            least(required_blocks, lit(task_count(a.sparkSession)))
            .cast("int")
            .alias(f"_{side}")
        )

    keys = a.select(key, lit("a").alias("_side")).union(b.select(key, lit("b")))
    hot_keys = broadcast_if_small(
        keys.groupBy(key)
        .agg(count_blocks("a"), count_blocks("b"))
        .where(greatest("_a", "_b") > 1)
    )

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        with_block_counts = df.join(hot_keys, key, "left").fillna(
            1, [salt_col, other_salt_col]
        )
        salted = with_block_counts.withColumn(
            salt_col, pmod(F.hash(spread_by), salt_col)
        )
        return salted.withColumn(other_salt_col, explode(indices(col(other_salt_col))))

    # A sort-merge join can spill to disk and keeps each key's pairs together.
    joined = (
        add_salt(a, "_a", "_b")
        .alias("a")
        .join(add_salt(b, "_b", "_a").alias("b").hint("merge"), [key, "_a", "_b"])
    )
    return joined.drop("_a", "_b")
