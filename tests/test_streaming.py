"""Tests that streaming results match batch results regardless of micro-batch boundaries or crashes."""

import time
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col

from tests import lakes
from tests.helpers import assert_rows_equal
from weirhouse.operators.flows import Flow, FlowError, run_flow
from weirhouse.operators.quarantine import Quarantine
from weirhouse.operators.run_reports import extract_failure_causes
from weirhouse.session import run_concurrently
from weirhouse.sources.run_log import RunLog
from weirhouse.sources.tables import SCHEMAS, stream_parquet, table_path
from weirhouse.streaming import jobs
from weirhouse.streaming.loads import (
    MicroBatch,
    SeenRows,
    append_batch,
    append_stream,
    append_deduplicated,
    foreach_batch,
    ingest_batch,
)

SOURCE_OF_JOB = {
    jobs.stream_etl_chained: "messages",
    jobs.stream_etl_micro_batch: "messages",
    jobs.stream_dedup_messages: "messages",
    jobs.stream_merge_messages: "messages",
    jobs.stream_csv_validated_load: "csv_files",
    jobs.stream_parquet_validation: "parquet_files",
    jobs.stream_table_metrics: "table_history",
    jobs.stream_run_failures_hourly: "run_log",
}


def crash_before_last_commit(output_dir: Path) -> None:
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_single_file_stream_reader(lake):
    return lambda spark: stream_parquet(
        spark, table_path(lake, "messages"), SCHEMAS["messages"], batch_bytes=1
    )


@pytest.mark.parametrize("job", SOURCE_OF_JOB, ids=lambda job: job.__name__)
def test_incremental_runs_with_replays_match_single_run(
    spark, awkward_lake, tmp_path, job
):
    tables = lakes.generate_edge_case_tables()
    source = SOURCE_OF_JOB[job]
    output_dir = tmp_path / "out"
    rows = Random(0).sample(tables[source], len(tables[source]))
    lake = lakes.write_lake(
        tmp_path / "lake", {"trusted_messages": tables["trusted_messages"]}
    )
    for delivery in (rows[0::3], rows[1::3], rows[2::3]):
        lakes.append_rows(Path(lake), source, delivery)
        job(spark, lake, str(output_dir))
        crash_before_last_commit(output_dir)

    expected_df = job(spark, awkward_lake, str(tmp_path / "at_once"))
    assert_rows_equal(
        job(spark, lake, str(output_dir)).drop("batch_id"),
        expected_df.drop("batch_id").collect(),
    )
    if source.endswith("_files"):
        quarantine_df, expected_quarantine_df = (
            Quarantine(spark, f"{tmp_path}/{run}/errors").files()
            for run in ("out", "at_once")
        )
        assert_rows_equal(
            quarantine_df.drop("checked_at"),
            expected_quarantine_df.drop("checked_at").collect(),
        )


@pytest.mark.parametrize(
    "job", [jobs.stream_dedup_messages, jobs.stream_run_failures_hourly]
)
def test_redelivery_is_idempotent(spark, tmp_path, job):
    source = SOURCE_OF_JOB[job]
    rows = lakes.generate_edge_case_tables()[source]
    lake = lakes.write_lake(tmp_path / "lake", {source: rows})
    first_result = job(spark, lake, f"{tmp_path}/out").collect()
    lakes.append_rows(Path(lake), source, rows)
    assert_rows_equal(job(spark, lake, f"{tmp_path}/out"), first_result)


def test_late_duplicate_does_not_trigger_full_state_scan(spark, tmp_path, monkeypatch):
    scanned_row_counts = []
    original_near = SeenRows.near

    def instrumented_near(state, rows):
        state_df = original_near(state, rows)
        state_df.collect()
        scan = state_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
        assert len(state_df.inputFiles()) <= 20
        return state_df

    monkeypatch.setattr(SeenRows, "near", instrumented_near)
    append = append_deduplicated(
        str(tmp_path), ["id"], position=col("id"), shelf_size=1000
    )
    for batch_id in range(50):
        batch_df = spark.range(101, numPartitions=1).selectExpr(
            f"IF(id < 100, id + {100 * batch_id}, 0) AS id"
        )
        assert append(MicroBatch(batch_df, batch_id, "stream")).counts == {
            "rowsWritten": 100
        }
    assert scanned_row_counts == [0] + [100] * 49


def test_scheduled_runs_load_only_new_files(spark, tmp_path):
    rows = lakes.generate_edge_case_tables()["messages"]
    raw_path = str(tmp_path)
    for load_run, delivery in enumerate([rows[:10], rows[10:30]], start=1):
        lakes.append_rows(tmp_path, "messages", delivery)
        jobs.load_new_deliveries(spark, raw_path, f"{tmp_path}/out", load_run)
    crash_before_last_commit(tmp_path / "out")
    loaded_df = jobs.load_new_deliveries(spark, raw_path, f"{tmp_path}/out", load_run=3)
    assert_rows_equal(loaded_df.groupBy("load_run").count(), [(1, 10), (2, 20)])


def test_replayed_batch_overwrites_its_log_entry(spark, tmp_path):
    rows = lakes.generate_edge_case_tables()["messages"]
    raw_path = str(tmp_path)
    expected = []
    for batch_id, month in enumerate([3, 5]):
        delivery = [row for row in rows if row[-1].month == month]
        n_rejected = sum(row[1] is None for row in delivery)
        month_start = delivery[0][-1].date().replace(day=1)
        expected.append(
            (
                "messages",
                batch_id,
                month_start,
                len(delivery),
                len(delivery) - n_rejected,
                n_rejected,
            )
        )
        lakes.append_rows(tmp_path, "messages", delivery)
        jobs.load_delivery_with_entry(spark, raw_path, f"{tmp_path}/out")
        crash_before_last_commit(tmp_path / "out")
    entries_df = jobs.load_delivery_with_entry(spark, raw_path, f"{tmp_path}/out")
    assert_rows_equal(entries_df.drop("execution_error", "duration_s"), expected)
    assert spark.read.parquet(f"{tmp_path}/out/trusted").count() == sum(
        entry[4] for entry in expected
    )


@pytest.mark.parametrize("by_batch", [False, True])
def test_run_log_entry_aggregates_micro_batch_counts(
    spark, awkward_lake, tmp_path, by_batch
):
    trusted_path = f"{tmp_path}/trusted"
    checkpoint_path = f"{tmp_path}/checkpoint"
    log = RunLog(spark, f"{tmp_path}/log")
    load = (
        foreach_batch(append_batch(trusted_path), checkpoint_path)
        if by_batch
        else append_stream(trusted_path, checkpoint_path)
    )
    flow = Flow("messages", make_single_file_stream_reader(awkward_lake), load=load)
    outcome = run_flow(flow, log)
    assert (outcome.batch_id, outcome.counts["rowsWritten"]) == (
        1,
        len(lakes.generate_edge_case_tables()["messages"]),
    )
    assert run_flow(flow, log).batch_id is None


def test_long_running_stream_is_logged_on_stop(spark, awkward_lake, tmp_path):
    load = append_stream(
        f"{tmp_path}/trusted",
        f"{tmp_path}/state",
        trigger={"processingTime": "100 milliseconds"},
    )
    flow = Flow("messages", make_single_file_stream_reader(awkward_lake), load=load)

    def stop_when_idle():
        while not spark.streams.active and not (tmp_path / "log").exists():
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()

    outcome, _ = run_concurrently(
        spark,
        [lambda: run_flow(flow, RunLog(spark, f"{tmp_path}/log")), stop_when_idle],
    )
    assert outcome.counts["rowsWritten"] == len(
        lakes.generate_edge_case_tables()["messages"]
    )


def test_missing_source_is_logged_as_extract_failure(spark, tmp_path):
    with pytest.raises(FlowError):
        jobs.stream_etl_chained(spark, f"{tmp_path}/nowhere", str(tmp_path))
    assert (
        extract_failure_causes(RunLog(spark, f"{tmp_path}/run_log").read())
        .first()
        .failed_stage
        == "extract"
    )


def test_micro_batch_error_fails_run_and_logs_root_cause(spark, awkward_lake, tmp_path):
    def fail_batch(batch):
        raise OSError("no room left")

    log = RunLog(spark, f"{tmp_path}/log")
    with pytest.raises(FlowError):
        run_flow(
            Flow(
                "messages",
                make_single_file_stream_reader(awkward_lake),
                load=foreach_batch(fail_batch, f"{tmp_path}/state"),
            ),
            log,
        )
    (failure,) = extract_failure_causes(log.read()).collect()
    assert failure.failed_stage == "stream" and "no room left" in failure.root_error
    assert not spark.streams.active
