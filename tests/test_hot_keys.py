"""Tests for data skew: a hot key holding a third of the rows is split across tasks without changing results."""

from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    last,
    lit,
    spark_partition_id,
)

from tests.helpers import assert_rows_equal, get_executed_plan, settings
from weirhouse.operators.groups import find_hot_keys, join_aggregate, with_group_totals
from weirhouse.operators.timelines import (
    Timeline,
    next_non_null,
    previous_non_null,
    sum_after,
    sum_before,
)

N_ROWS = 9_000


@pytest.fixture
def rows(spark, as_if_large):
    """Yield a skewed DataFrame whose hot key (null) has a constant time and long runs of null values."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(N_ROWS, numPartitions=8).selectExpr(
            "IF(id % 3 = 0, NULL, id % 1000) AS key",
            "IF(id % 3 = 0, 0, id % 7) AS time",
            "id",
            "IF(id BETWEEN 2000 AND 6000 OR id % 5 = 0, NULL, id) AS value",
        )


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_only_keys_above_per_task_row_threshold_are_hot(rows):
    assert_rows_equal(
        rows.where(find_hot_keys(rows, ["key"])).select("key").distinct(), [(None,)]
    )
    assert find_hot_keys(rows.where("key IS NOT NULL"), ["key"]) is None


def test_timeline_scans_match_window_functions(rows):
    value_col = col("value")
    window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = rows.select(
        "*",
        last(value_col, ignorenulls=True).over(preceding_window),
        first(value_col, ignorenulls=True).over(following_window),
        coalesce(F.sum(value_col).over(preceding_window), lit(0)),
        coalesce(F.sum(value_col).over(following_window), lit(0)),
    )
    timeline = Timeline.of(
        rows.unionAll(rows.where("id % 4 = 0")), ["key"], ["time", "id"]
    ).distinct()
    scanned = timeline.scan(
        a=previous_non_null(value_col),
        b=next_non_null(value_col),
        c=sum_before(value_col),
        d=sum_after(value_col),
    )
    assert_rows_equal(scanned.rows(), expected_df.collect())
    assert (
        timeline.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0]
        < N_ROWS / 12
    )


def test_group_totals_are_salted(rows):
    keyed_df = rows.fillna(-1, "key")
    aggregates = {"n": count("*"), "lowest": F.min("value")}
    actual_df = with_group_totals(keyed_df, ["key"], aggregates, spread_by=["id"])
    window = Window.partitionBy("key")
    assert_rows_equal(
        actual_df,
        keyed_df.select(
            "*", count("*").over(window), F.min("value").over(window)
        ).collect(),
    )
    assert max_partition_fraction(actual_df.where(col("n") == N_ROWS / 3)) < 0.4


@pytest.mark.parametrize(
    "guess", ["true", "false", "key < 3"], ids=["right", "none", "wrong"]
)
def test_group_totals_are_independent_of_hot_key_detection(rows, guess):
    keyed_df = rows.withColumn(
        "key", expr("IF(id % 10 = 1, NULL, coalesce(key, 1000))")
    )
    aggregates = {
        "n": count("*"),
        "lowest": F.min("value"),
        "null_if_hot": F.max(expr("nullif(time, 0)")),
    }
    add_totals = partial(
        with_group_totals,
        keyed_df,
        ["key"],
        aggregates,
        spread_by=["id"],
        having=col("lowest") < 900,
    )
    assert_rows_equal(
        add_totals(hot_keys_from=keyed_df.where(guess)), add_totals().collect()
    )


def test_join_aggregate_allows_aqe_skew_join(spark, rows):
    keyed_df = rows.fillna(-1, "key")
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_skew_thresholds):
        assert "skew=true" not in get_executed_plan(
            keyed_df.join(keyed_df.groupBy("key").count(), "key")
        )
        assert "skew=true" in get_executed_plan(
            join_aggregate(keyed_df, keyed_df.groupBy("key").count(), ["key"])
        )
