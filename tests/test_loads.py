"""Tests for batch load side effects: output files, quarantined records and run log entries."""

import json
from collections import Counter
from datetime import datetime

import pytest

from tests.helpers import assert_rows_equal, get_parquet_mtimes, read_records
from tests.lakes import append_rows, write_lake
from weirhouse.operators.loads import StrategyLoad
from weirhouse.plans import feed
from weirhouse.sources.run_log import RunLog


@pytest.mark.parametrize(
    "job",
    [
        feed.batch_etl_chained,
        feed.typed_daily_load,
        feed.entity_strategy_load,
        feed.reload_recent_days,
    ],
    ids=lambda job: job.__name__,
)
def test_load_is_idempotent(spark, awkward_lake, tmp_path, job):
    first_run_rows = job(spark, awkward_lake, str(tmp_path)).collect()
    assert_rows_equal(job(spark, awkward_lake, str(tmp_path)), first_run_rows)


def test_each_record_is_either_cast_or_quarantined_unchanged(
    spark, awkward_lake, tmp_path
):
    records_by_id = {
        row["record_id"]: tuple(row.values())
        for row in read_records(awkward_lake, "messages")
    }
    accepted_ids = [
        row.record_id
        for row in feed.typed_daily_load(spark, awkward_lake, str(tmp_path)).collect()
    ]
    rejected_rows = [
        row for record_id, row in records_by_id.items() if record_id not in accepted_ids
    ]

    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/errors").where("reason <> ''").drop("reason"),
        rejected_rows,
    )
    assert (tmp_path / "trusted" / "fecha=2024-05-01").is_dir()
    (entry,) = RunLog(spark, f"{tmp_path}/run_log").read().collect()
    assert entry.operation_metrics["rowsWritten"] == len(accepted_ids)
    assert json.loads(entry.errors["DataProcessing"])[0]["message"].startswith(
        f"{len(rejected_rows)} rejected rows"
    )


def test_each_entity_is_written_to_its_own_directory(spark, awkward_lake, tmp_path):
    feed.entity_strategy_load(spark, awkward_lake, str(tmp_path))
    row_counts = Counter(row["canal"] for row in read_records(awkward_lake, "messages"))
    entity_dirs = list((tmp_path / "trusted").iterdir())
    assert {path.name for path in entity_dirs} == {"sms", "correo", "push"}
    for path in entity_dirs:
        assert_rows_equal(
            spark.read.parquet(str(path)).groupBy("canal").count(),
            [(path.name, row_counts[path.name])],
        )


def test_strategy_lookup_raises_for_unknown_entity():
    with pytest.raises(ValueError, match="No strategy found for entity: fax"):
        StrategyLoad("trusted", "errors", "canal", {"sms": []}).strategy("fax")


def test_reload_overwrites_only_affected_date_partitions(spark, tmp_path):
    def make_message(record_id, day, received_at):
        return record_id, "1", "1", day, "sent", "sms", None, received_at

    initial_rows = [
        make_message(1, "2024-05-01", datetime(2024, 5, 1)),
        make_message(2, "2024-05-02", datetime(2024, 5, 2)),
    ]
    lake = write_lake(tmp_path / "lake", {"messages": initial_rows})
    output_path = str(tmp_path / "out")
    feed.reload_recent_days(spark, lake, output_path)
    mtimes_before = get_parquet_mtimes(f"{output_path}/trusted/fecha=2024-05-01")

    append_rows(
        tmp_path / "lake",
        "messages",
        [make_message(3, "2024-05-02", datetime(2024, 5, 29))],
    )
    summary_df = feed.reload_recent_days(spark, lake, output_path)
    assert_rows_equal(
        summary_df.selectExpr("day(fecha)", "n_records", "refreshed"),
        [(1, 1, False), (2, 2, True)],
    )
    assert (
        mtimes_before
        and get_parquet_mtimes(f"{output_path}/trusted/fecha=2024-05-01")
        == mtimes_before
    )
