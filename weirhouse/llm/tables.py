"""Corpus table schemas, and helpers for joining computed results back to corpus rows."""

from collections.abc import Sequence
from itertools import count, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from weirhouse.sources.tables import read_table
from weirhouse.sources.workspace import store

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

# Session config key for the broadcast threshold. Lookup tables with a larger measured size use a shuffle join.
BROADCAST_BYTES_SETTING = "spark.weirhouse.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024**2
_ROW_OVERHEAD_BYTES = 32


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return read_table(spark, data_dir, name, SCHEMAS[name])


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], *column_names: str
) -> DataFrame:
    """Build a small DataFrame from literal rows that executors can read without starting a Python worker."""
    return (
        spark.range(1)
        .select(inline(array(*(struct(*map(lit, row)) for row in rows))))
        .toDF(*column_names)
    )


def get_temp_column_names(df: DataFrame, n_columns: int) -> list[str]:
    """Return temporary column names that do not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return list(
        islice(
            (
                name
                for index in count()
                if (name := f"_work{index}") not in existing_names
            ),
            n_columns,
        )
    )


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Flatten a struct column into top-level columns, replacing existing columns with the same names."""
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def row_key(id_col: str, value_col: str) -> Column:
    """Return a compact, non-null key that distinguishes rows even when their id is null or duplicated."""
    return struct(xxhash64(id_col).alias("id"), xxhash64(value_col).alias("value"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise one side of a join, and add a broadcast hint if its measured size is within the threshold."""
    stored_df, metrics = store(
        df, bytes=F.sum(octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES)
    )
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    return broadcast(stored_df) if (metrics["bytes"] or 0) <= max_bytes else stored_df


def join_column(
    df: DataFrame, key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` by left-joining ``lookup_df``, which has a unique key and a value. Unmatched rows get null.

    Both sides are read directly from storage, so adaptive query execution can split a skewed key in a shuffle join.
    """
    key_col, value_col = get_temp_column_names(df.withColumn(name, lit(None)), 2)
    right_df = broadcast_if_small(lookup_df.toDF(key_col, value_col))
    return (
        df.join(right_df, key == col(key_col), "left")
        .withColumn(name, col(value_col))
        .drop(key_col, value_col)
    )


def take_bounded_sample(
    df: DataFrame, limit: int, sample_hash: Column, group: Column | None = None
) -> DataFrame:
    """Sample at most ``limit`` rows by ``sample_hash``, stratified evenly across the values of ``group``.

    The sample is materialised so that collecting it fetches only these rows rather than the top rows of every task.
    """
    group = lit(True) if group is None else group
    (size_col,) = get_temp_column_names(df, 1)
    expected_rank = (sample_hash / 2.0**64 + 0.5) * col(size_col)
    sized_df = join_column(df, group, df.groupBy(group).count(), size_col)
    return store(
        sized_df.where(expected_rank < 2 * limit)
        .orderBy(expected_rank, group)
        .limit(limit)
        .drop(size_col)
    )[0]
