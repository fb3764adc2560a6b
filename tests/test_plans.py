"""Tests that physical plans scale to large datasets."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import assert_rows_equal, get_executed_plan, settings
from weirhouse import session
from weirhouse.operators.ingestion import Ingestion, filter_data_files
from weirhouse.operators.loads import write_to
from weirhouse.operators.quarantine import Quarantine
from weirhouse.operators.snapshots import validity_periods
from weirhouse.plans import lake_tables, landing, objects, runs
from weirhouse.plans.defaults import LANDED_FORMATS
from weirhouse.sources.tables import read_table
from weirhouse.sources.workspace import new_scratch_path

REPORTS = [
    objects.prefix_inventory,
    objects.flow_input_selection,
    objects.redelivered_objects,
    lake_tables.table_maintenance_status,
    lake_tables.required_schema_diff,
    lake_tables.commit_metrics_backfill,
    runs.flow_failure_streaks,
    runs.run_commit_reconciliation,
]


@pytest.mark.parametrize("job", REPORTS, ids=lambda job: job.__name__)
def test_reports_avoid_cross_joins_and_single_partition_shuffles(
    spark, awkward_lake, as_if_large, job
):
    plan = get_executed_plan(job(spark, awkward_lake))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Exchange SinglePartition", plan
    )


@pytest.mark.parametrize(
    "file_format", LANDED_FORMATS, ids=lambda file_format: file_format.name
)
def test_files_are_validated_without_shuffle_and_decoded_once(
    spark, awkward_lake, file_format
):
    files_df = read_table(spark, awkward_lake, f"{file_format.name}_files")
    for result_df in (
        file_format.check(files_df).where("message IS NULL"),
        file_format.read_valid(files_df),
    ):
        plan = get_executed_plan(result_df)
        assert "Exchange" not in plan
        assert len(re.findall("ArrowEvalPython|MapInArrow", plan)) == (
            file_format.name == "parquet"
        )


@pytest.mark.parametrize(
    "file_format", LANDED_FORMATS, ids=lambda file_format: file_format.name
)
def test_ingestion_reads_files_once_without_shuffling_them(
    spark, awkward_lake, as_if_large, tmp_path, monkeypatch, file_format
):
    files_df = filter_data_files(
        read_table(spark, awkward_lake, f"{file_format.name}_files")
    )
    ingest = Ingestion(
        file_format,
        Quarantine(spark, f"{tmp_path}/errors"),
        write_to(f"{tmp_path}/trusted"),
    )
    assert ingest(files_df).counts["filesRejected"]
    n_fetched = spark.sparkContext.accumulator(0)
    plans = []
    original_write = DataFrameWriter.parquet

    def fetch_counted(batches):
        for batch in batches:
            n_fetched.add(len(batch))
            yield batch

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(session, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    ingest(files_df.mapInArrow(fetch_counted, files_df.schema))
    plan_counts = Counter(
        ("fetch_counted" in plan, "Exchange" in plan) for plan in plans
    )
    assert n_fetched.value == files_df.count()
    assert (
        plan_counts[True, False] == 1
        and not plan_counts[True, True]
        and plan_counts[False, True]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/trusted"),
        file_format.read_valid(files_df).collect(),
    )


def test_schemas_are_parsed_once(spark, awkward_lake):
    assert (
        get_executed_plan(lake_tables.schema_evolution(spark, awkward_lake)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_lookback_filter_is_pushed_down_and_content_column_is_pruned(
    spark, awkward_lake
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(landing.recent_local_files(spark, awkward_lake))
    assert "GreaterThanOrEqual(updated_at" in plan and "file_bytes" not in plan


def test_validity_periods_use_one_shuffle_and_one_sort(spark, awkward_lake):
    messages_df = read_table(spark, awkward_lake, "messages")
    plan = get_executed_plan(
        validity_periods(
            messages_df, "comunicacion_id", "estado", ["received_at", "record_id"]
        )
    )
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)


def test_duplicate_detection_scans_listing_once(spark, awkward_lake, as_if_large):
    assert (
        get_executed_plan(objects.redelivered_objects(spark, awkward_lake)).count(
            "FileScan"
        )
        == 1
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "job").startswith(checkpoint_dir)
