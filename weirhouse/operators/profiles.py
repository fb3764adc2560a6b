"""Data profiling for raw string columns before they are loaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    length,
    lit,
    struct,
)

# A HyperLogLog sketch with 2**15 buckets uses 32 KB and has a typical relative error of 0.6%.
_SKETCH_LOG_BUCKETS = 15


def profile_text_columns(
    df: DataFrame, group_by: str, columns: Sequence[str]
) -> DataFrame:
    """Return row, null, empty string and approximate distinct counts, and the maximum length, per group and column.

    All columns are profiled in a single pass, and each task shuffles only one row of counts and sketches per group.
    """

    def build_profile(column_name: str) -> Column:
        value = col(column_name)
        n_empty = count_if(value == "")
        # The sketch ignores empty strings, so add one if any are present.
        n_distinct = hll_sketch_estimate(
            hll_sketch_agg(value, _SKETCH_LOG_BUCKETS)
        ) + least(n_empty, lit(1))
        return struct(
            lit(column_name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_null"),
            n_empty.alias("n_empty"),
            F.max(length(value)).alias("max_length"),
            n_distinct.alias("n_distinct"),
        )

    profiles_df = df.groupBy(group_by).agg(
        array(*(build_profile(name) for name in columns)).alias("profiles")
    )
    return profiles_df.select(group_by, inline("profiles"))
