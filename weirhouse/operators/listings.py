"""Queries over an object store listing, which may contain duplicate rows and older revisions of an object."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, max_by, struct, when

from weirhouse.functions import paths
from weirhouse.functions.times import timestamp_ntz_literal, look_back_start
from weirhouse.operators.groups import with_group_totals


def get_current_objects(listing_df: DataFrame) -> DataFrame:
    """Return the latest revision of each object."""
    # Aggregate each column separately so that unused columns are pruned and numeric ones avoid a sort.
    latest_values = (
        max_by(name, "revision").alias(name)
        for name in ("size_bytes", "updated_at", "checksum")
    )
    return listing_df.groupBy("bucket_name", "object_name").agg(*latest_values)


def get_data_objects(listing_df: DataFrame) -> DataFrame:
    """Return the current objects, excluding folder placeholders and success markers."""
    return get_current_objects(listing_df.where(~paths.is_marker(col("object_name"))))


def object_uri() -> Column:
    """Return the URI of a listed object."""
    return paths.object_uri(col("bucket_name"), col("object_name"))


def get_recent_objects(listing_df: DataFrame, today: date, days_back: int) -> DataFrame:
    """Return the data objects modified at most ``days_back`` full UTC days before ``today``, with their ``uri``."""
    recent_df = get_data_objects(listing_df).where(
        col("updated_at") >= timestamp_ntz_literal(look_back_start(today, days_back))
    )
    return recent_df.select(
        "bucket_name",
        "object_name",
        object_uri().alias("uri"),
        "size_bytes",
        "updated_at",
    )


def compute_usage_by_parent(listing_df: DataFrame) -> DataFrame:
    """Return object counts, total bytes and latest modification time per ``parent`` folder, excluding subfolders."""
    return (
        get_data_objects(listing_df)
        .groupBy("bucket_name", paths.parent_folder(col("object_name")).alias("parent"))
        .agg(
            count("*").alias("n_objects"),
            count_if(col("size_bytes") == 0).alias("n_empty"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("updated_at").alias("newest_at"),
        )
    )


def compute_usage_by_folder(listing_df: DataFrame) -> DataFrame:
    """Return object counts, total bytes and latest modification time per folder, including all subfolders.

    Objects are pre-aggregated by parent folder, so only the subtotals are exploded across ancestor folders.
    """
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_objects", "n_empty", "total_bytes")
    )
    return (
        compute_usage_by_parent(listing_df)
        .withColumn("folder", explode(paths.ancestor_folders(col("parent"))))
        .groupBy(
            "bucket_name", "folder", paths.folder_depth(col("folder")).alias("depth")
        )
        .agg(*sum_exprs, F.max("newest_at").alias("newest_at"))
    )


def find_incomplete_folders(listing_df: DataFrame) -> DataFrame:
    """Return the folders that directly contain data and whose success marker is missing or older than that data."""
    object_name = col("object_name")
    is_data = paths.last_segment(object_name) != paths.SUCCESS_MARKER
    folders_df = (
        get_current_objects(
            listing_df.where(object_name.contains("/") & ~object_name.endswith("/"))
        )
        .groupBy("bucket_name", paths.parent_folder(object_name).alias("folder"))
        .agg(
            count_if(is_data).alias("n_objects"),
            F.sum(when(is_data, col("size_bytes"))).alias("total_bytes"),
            F.max(when(is_data, col("updated_at"))).alias("newest_at"),
            F.max(when(~is_data, col("updated_at"))).alias("marked_at"),
        )
    )
    marked_at = col("marked_at")
    problem = when(marked_at.isNull(), "no_marker").when(
        col("newest_at") > marked_at, "changed_after_marker"
    )
    return folders_df.where((col("n_objects") > 0) & problem.isNotNull()).select(
        "bucket_name",
        "folder",
        problem.alias("problem"),
        "n_objects",
        "total_bytes",
        "newest_at",
    )


def find_duplicate_objects(listing_df: DataFrame) -> DataFrame:
    """Return the objects that duplicate an earlier one by checksum and size, with the URI of the earliest copy."""
    content_key = ["checksum", "size_bytes"]
    has_content = col("checksum").isNotNull() & (col("size_bytes") > 0)
    # Select the struct instead of its fields to avoid shuffling the bucket and object names twice.
    sort_key = struct("updated_at", "bucket_name", "object_name").alias("seniority")
    duplicates_df = with_group_totals(
        get_data_objects(listing_df).where(has_content).select(*content_key, sort_key),
        content_key,
        {"original": F.min("seniority"), "n_copies": count("*")},
        spread_by=["seniority"],
        having=col("n_copies") > 1,
        hot_keys_from=listing_df.where(has_content),
    )
    original_uri = paths.object_uri(
        col("original.bucket_name"), col("original.object_name")
    )
    return duplicates_df.where(col("seniority") != col("original")).select(
        "seniority.bucket_name",
        "seniority.object_name",
        original_uri.alias("original_uri"),
        "size_bytes",
        "n_copies",
    )
