"""Tests for detecting objects that duplicate an earlier object's content. The listings are synthetic."""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.helpers import (
    assert_rows_equal,
    count_shuffled_rows,
    get_executed_plan,
    settings,
)
from weirhouse.operators.groups import HOT_KEY_ROWS_SETTING
from weirhouse.operators.listings import find_duplicate_objects
from weirhouse.sources.tables import SCHEMAS

EARLY = datetime(2024, 5, 1)
LATE = datetime(2024, 5, 2)
N_OBJECTS = 3_000


def create_object_listing(spark, checksum_expr):
    """Create a listing of objects named and timestamped by ``id``, with checksums from a SQL expression over ``id``."""
    return spark.range(N_OBJECTS, numPartitions=4).selectExpr(
        "string(id) AS object_name",
        "'b' AS bucket_name",
        "1L AS revision",
        "5L AS size_bytes",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-05-01') AS updated_at",
        f"string({checksum_expr}) AS checksum",
    )


def test_objects_are_shuffled_once_by_name_and_once_by_content(spark, as_if_large):
    duplicates_df = find_duplicate_objects(create_object_listing(spark, "id DIV 2"))
    assert count_shuffled_rows(duplicates_df) == 2 * N_OBJECTS
    assert "Join" not in get_executed_plan(duplicates_df)
    assert_rows_equal(
        duplicates_df,
        [("b", str(n), f"gs://b/{n - 1}", 5, 2) for n in range(1, N_OBJECTS, 2)],
    )


def test_skewed_checksum_is_split_across_partitions(spark, as_if_large):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        duplicates_df = find_duplicate_objects(
            create_object_listing(spark, "IF(id % 3 = 0, 0, id)")
        )
        assert_rows_equal(
            duplicates_df,
            [
                ("b", str(n), "gs://b/0", 5, N_OBJECTS // 3)
                for n in range(3, N_OBJECTS, 3)
            ],
        )
        assert (
            duplicates_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < N_OBJECTS / 9
        )
        assert count_shuffled_rows(duplicates_df) < 2.1 * N_OBJECTS


def test_handles_nulls_ties_duplicate_rows_and_old_revisions(spark):
    rows = [
        ("first", "b", 1, 5, EARLY, "aa"),
        *[("repeated", "b", 1, 5, LATE, "aa")] * 2,
        *[("repeated alone", "b", 1, 5, LATE, "AA")] * 2,
        ("other size", "b", 1, 6, LATE, "aa"),
        (None, "b", 1, 5, LATE, "aa"),
        ("no revision", "b", None, 5, LATE, "aa"),
        ("folder/_SUCCESS", "b", 1, 5, LATE, "aa"),
        ("overwritten", "b", 1, 5, EARLY, "aa"),
        ("overwritten", "b", 2, 5, LATE, None),
        ("no checksum", "b", 1, 5, LATE, None),
        *(
            (f"size {size} {i}", "b", 1, size, LATE, "aa")
            for size in (None, 0, -1)
            for i in range(2)
        ),
        ("", "b", 1, 5, EARLY, ""),
        ("tied", "a", 1, 5, EARLY, ""),
        ("dated", "b", 1, 5, EARLY, "cc"),
        ("undated", "b", 1, 5, None, "cc"),
        ("in a bucket", "b", 1, 5, EARLY, "dd"),
        ("in none", None, 1, 5, EARLY, "dd"),
    ]
    expected = [
        ("b", "repeated", "gs://b/first", 5, 2),
        ("b", "", "gs://a/tied", 5, 2),
        ("b", "dated", "gs://b/undated", 5, 2),
        ("b", "in a bucket", None, 5, 2),
    ]
    listing_df = spark.createDataFrame(rows, SCHEMAS["object_listing"])
    assert_rows_equal(find_duplicate_objects(listing_df), expected)
    with settings(spark, {HOT_KEY_ROWS_SETTING: "1"}):
        assert_rows_equal(find_duplicate_objects(listing_df), expected)
    assert_rows_equal(find_duplicate_objects(listing_df.where("false")), [])
