"""Tests for ingestion formats, quarantine and reporting. The corrupt files are synthetic."""

import json
from datetime import date, datetime

import pytest

from tests.helpers import assert_rows_equal
from tests.lakes import write_lake
from weirhouse.operators.flows import FlowError
from weirhouse.operators.quarantine import Quarantine
from weirhouse.operators.run_reports import summarize_rejected_files
from weirhouse.plans import landing
from weirhouse.sources.run_log import RunLog
from weirhouse.sources.tables import SCHEMAS


def create_csv_files_df(spark, files, day=1):
    rows = [(path, datetime(2024, 5, day), content) for path, content in files.items()]
    return spark.createDataFrame(rows, SCHEMAS["csv_files"])


@pytest.mark.parametrize(
    "job",
    [
        landing.csv_validation_report,
        landing.csv_validated_load,
        landing.parquet_validation,
        landing.parquet_declared_read,
    ],
    ids=lambda job: job.__name__,
)
def test_rejected_files_in_run_log_match_quarantine_manifest(
    spark, awkward_lake, tmp_path, job
):
    job(spark, awkward_lake, str(tmp_path))
    quarantined_files = (
        Quarantine(spark, f"{tmp_path}/errors")
        .manifest()
        .select("file_path", "reason")
        .collect()
    )
    assert quarantined_files
    log = RunLog(spark, f"{tmp_path}/run_log")
    assert_rows_equal(
        summarize_rejected_files(log.read(), log.bad_files()).select(
            "file_path", "message"
        ),
        quarantined_files,
    )


def test_scheduled_runs_load_each_file_exactly_once_after_partial_failure(
    spark, tmp_path
):
    files = [("a.csv", 1, b"h\n1,,,,\n2,,,,"), ("empty.csv", 1, b"")]
    files += [("bad.csv", 2, b"h\nx"), ("later.csv", 3, b"h\n3,,,,")]
    rows = [(name, datetime(2024, 5, day), content) for name, day, content in files]
    lake = write_lake(tmp_path / "lake", {"csv_files": rows})
    output_path = f"{tmp_path}/out"
    failing_transforms = [
        lambda df: df.where("assert_true(comunicacion_id < 2) IS NULL")
    ]
    with pytest.raises(FlowError):
        landing.ingest_new_files(
            spark, lake, output_path, date(2024, 5, 2), transforms=failing_transforms
        )
    for day in (3, 3, 4):
        landing.ingest_new_files(spark, lake, output_path, date(2024, 5, day))

    loaded = [
        (name, date(2024, 5, 3), None, n)
        for name, n in [("a.csv", 2), ("empty.csv", 0), ("later.csv", 1)]
    ]
    rejected = ("bad.csv", date(2024, 5, 2), "Schema does not match", 0)
    assert_rows_equal(
        landing.ingestion_history(spark, output_path), [*loaded, rejected]
    )
    assert spark.read.parquet(f"{output_path}/trusted").count() == 3


def test_tolerant_load_quarantines_bad_records_and_reports_all_invalid_files(
    spark, awkward_lake, tmp_path
):
    landing.csv_tolerant_load(spark, awkward_lake, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/errors"),
        landing.csv_rejected_records(spark, awkward_lake).collect(),
    )
    invalid_df = (
        landing.csv_validation(spark, awkward_lake)
        .select("file_path", "message")
        .dropna()
    )
    assert_rows_equal(
        RunLog(spark, f"{tmp_path}/run_log").bad_files().select(*invalid_df.columns),
        invalid_df.collect(),
    )
