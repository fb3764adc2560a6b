"""Exact deduplication: group by a 128-bit hash, then compare the bytes within each group.

The first pass shuffles only hashes. Full texts are grouped only for rows that share a hash, after map-side partial
aggregation, and group aggregates are joined back to the rows with a salted join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5, min_by, struct, unhex, xxhash64

from weirhouse.llm.tables import (
    broadcast_if_small,
    flatten_struct,
    get_temp_column_names,
)
from weirhouse.llm.text import text_or_empty
from weirhouse.operators.groups import with_group_totals
from weirhouse.sources.workspace import store

TextFunction = Callable[[Column], Column]


def content_hash(content: Column) -> Column:
    """Return the 128-bit hash of a text. It need not be collision-resistant, because matches are verified."""
    return unhex(md5(content))


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: TextFunction | None = None,
    prefer: Sequence[Column] = (),
    digest: TextFunction = content_hash,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` for each group of texts that are equal after ``normalise``.

    Each group keeps the first row in ascending order of ``prefer`` and then id, with null ids last. Null text is
    treated as empty, and long texts are compared in full. Repeated rows each count towards the group size, and tied
    rows get the same values. Empty input returns no rows; existing columns with these names are overwritten.
    """
    unique_docs, candidates = _split_duplicate_candidates(
        docs, normalise, prefer, digest, id_col, text_col
    )
    aggregates = {"best": F.min("rank"), "size": count(lit(1))}
    grouped = with_group_totals(
        store(candidates)[0], ["digest", "content"], aggregates, spread_by=["rank"]
    )

    (dedup_col,) = get_temp_column_names(docs, 1)
    unique_docs = unique_docs.withColumn(
        dedup_col, _build_dedup_struct(col(id_col), lit(1), lit(True))
    )
    grouped = grouped.select(
        "row.*",
        _build_dedup_struct(col("best.id"), col("size"), col("rank") == col("best")),
    )
    return flatten_struct(unique_docs.union(grouped), dedup_col)


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: TextFunction | None = None,
    prefer: Sequence[Column] = (),
    digest: TextFunction = content_hash,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per group found by ``mark_exact_duplicates``, even if rows are identical."""
    unique_docs, candidates = _split_duplicate_candidates(
        docs, normalise, prefer, digest, id_col, text_col
    )
    best_row = min_by("row", struct("rank", xxhash64(col("row").cast("string"))))
    return unique_docs.union(
        candidates.groupBy("digest", "content")
        .agg(best_row.alias("row"))
        .select("row.*")
    )


def _build_dedup_struct(keep_id: Column, group_size: Column, is_kept: Column) -> Column:
    return struct(
        keep_id.alias("keep_id"),
        group_size.cast("long").alias("group_size"),
        is_kept.alias("kept"),
    )


def _split_duplicate_candidates(
    docs: DataFrame,
    normalise: TextFunction | None,
    prefer: Sequence[Column],
    digest: TextFunction,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows known to be unique, and the duplicate candidates as ``(digest, content, rank, row)``."""
    content = (
        normalise(text_or_empty(text_col)) if normalise else text_or_empty(text_col)
    )
    # A unique text that shares its id with a candidate becomes a candidate too, which only costs an extra comparison.
    id_hash = xxhash64(id_col)
    hashes, _ = store(
        docs.select(id_hash.alias("handle"), digest(content).alias("digest"))
    )
    duplicate_hashes = with_group_totals(
        hashes, ["digest"], {"n": count("*")}, spread_by=["handle"], having=col("n") > 1
    )

    (key_col,) = get_temp_column_names(docs, 1)
    candidate_keys = broadcast_if_small(
        duplicate_hashes.select(col("handle").alias(key_col)).distinct()
    )
    rank = struct(
        *prefer, col(id_col).isNull().alias("unnamed"), col(id_col).alias("id")
    )
    candidates = docs.join(candidate_keys, id_hash == col(key_col), "left_semi")
    candidates = candidates.select(
        content.alias("content"), rank.alias("rank"), struct("*").alias("row")
    )
    unique_docs = docs.join(candidate_keys, id_hash == col(key_col), "left_anti")
    return unique_docs, candidates.withColumn("digest", digest(col("content")))
