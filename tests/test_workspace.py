"""Tests that cleanup deletes scratch tables after use and leaves other data intact. Failures are simulated."""

from datetime import date

import pytest
from py4j.protocol import Py4JError
from pyspark import cloudpickle
from weirhouse.session import run_concurrently
from weirhouse.sources import workspace
from weirhouse.sources.tables import stream_parquet
from weirhouse.sources.workspace import new_scratch_path, scratch, store
from weirhouse.streaming.loads import foreach_batch


def test_scratch_context_deletes_only_its_own_tables(spark, working_folder):
    existing_df, _ = store(spark.range(1))
    with scratch(spark):
        outer_df, _ = store(spark.range(2))
        with pytest.raises(OSError), scratch(spark):
            run_concurrently(spark, [lambda: store(spark.range(3))])
            raise OSError("no room left")
        assert len(list(working_folder.glob("step-*"))) == 2
        result_path = new_scratch_path(spark, "result")
        outer_df.write.parquet(result_path)
    assert len(list(working_folder.glob("step-*"))) == 1
    assert (existing_df.count(), spark.read.parquet(result_path).count()) == (1, 2)


def test_cleanup_failure_is_logged_without_raising(
    spark, working_folder, monkeypatch, caplog
):
    def raise_permission_denied(*_):
        raise Py4JError("permission denied")

    monkeypatch.setattr(workspace, "hadoop_location", raise_permission_denied)
    with scratch(spark):
        store(spark.range(1))
    (leftover_path,) = working_folder.glob("step-*")
    assert str(leftover_path) in caplog.text


def test_store_is_picklable_inside_scratch_context(spark):
    with scratch(spark):
        assert cloudpickle.loads(cloudpickle.dumps(store)).__name__ == "store"


def test_scratch_tables_are_deleted_after_each_micro_batch(
    spark, working_folder, tmp_path
):
    spark.range(3, numPartitions=3).write.parquet(f"{tmp_path}/raw")
    table_counts = []

    def process_batch(batch):
        store(batch.rows)
        table_counts.append(len(list(working_folder.glob("step-*"))))

    foreach_batch(process_batch, f"{tmp_path}/state")(
        stream_parquet(spark, f"{tmp_path}/raw", "id bigint", batch_bytes=1)
    )
    assert table_counts == [1, 1, 1] and not list(working_folder.glob("step-*"))
