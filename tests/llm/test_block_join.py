"""Tests comparing the block join with a standard inner join."""

from pyspark.sql.functions import spark_partition_id

from tests.helpers import assert_rows_equal, settings
from tests.llm.corpora import create_df
from weirhouse.llm.block_join import block_join


def test_emits_each_pair_once_and_splits_hot_keys_across_partitions(spark):
    row_counts = {
        "both": (40, 30),
        "left": (50, 1),
        "right": (1, 50),
        "cold": (2, 2),
        "unmet": (30, 0),
        None: (20, 20),
    }
    left_rows, right_rows = (
        [(key, row_id) for key in row_counts for row_id in range(row_counts[key][side])]
        for side in (0, 1)
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = block_join(
            *(
                create_df(spark, rows, "key string, row bigint")
                for rows in (left_rows, right_rows)
            ),
            "key",
            "row",
            5
        )
        expected_pairs = [
            (left_key, left_id, right_id)
            for left_key, left_id in left_rows
            for right_key, right_id in right_rows
            if left_key and left_key == right_key
        ]
        assert_rows_equal(joined_df.select("key", "a.row", "b.row"), expected_pairs)
        partition_counts_df = (
            joined_df.select("key", spark_partition_id())
            .distinct()
            .groupBy("key")
            .count()
        )
        assert {
            key
            for key, n_partitions in partition_counts_df.collect()
            if n_partitions > 2
        } == {"both", "left", "right"}
