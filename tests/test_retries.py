"""Tests that retrying a partially completed task does not affect results or counts."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.helpers import assert_rows_equal
from weirhouse.operators.stored_tables import StoredTable
from weirhouse.sources.storage import write_folder
from weirhouse.sources.workspace import checkpoint, store


def fail_first_attempt(df):
    """Make every task fail on its first attempt, after emitting all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_retried_write_stores_and_counts_each_row_once(spark, tmp_path):
    metrics = write_folder(
        fail_first_attempt(spark.range(1000)),
        str(tmp_path),
        measures={"total": F.sum("id")},
    )
    assert metrics == {"rows": 1000, "total": sum(range(1000))}
    assert spark.read.parquet(str(tmp_path)).count() == 1000


@pytest.mark.parametrize("save", [checkpoint, store])
def test_retried_materialisation_stores_and_counts_each_row_once(spark, save):
    df, counts = save(fail_first_attempt(spark.range(1000)))
    assert counts["rows"] == df.count() == 1000


def test_retried_merge_counts_each_key_once(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), "id long, version long", key=["id"], order=["version"]
    )
    table.create(spark.range(10).withColumn("version", lit(0).cast("long")))
    commit = table.merge(
        fail_first_attempt(
            spark.range(100).selectExpr("id % 25 AS id", "id AS version")
        )
    )
    assert (
        commit.count("numTargetRowsUpdated"),
        commit.count("numTargetRowsInserted"),
    ) == (10, 15)
    assert_rows_equal(table.read(), [(key, 75 + key) for key in range(25)])
