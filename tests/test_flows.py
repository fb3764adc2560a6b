"""Tests for running single flows, multiple flows and configured flows selected by name."""

import json
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import concat, lit

from tests.helpers import assert_rows_equal, get_parquet_mtimes, read_records
from tests.lakes import write_lake
from weirhouse.operators.flows import Flow, FlowError, resume_flows, run_flow, run_flows
from weirhouse.operators.loads import write_to
from weirhouse.operators.run_reports import (
    extract_failure_causes,
    build_flat_report,
    build_run_summary,
)
from weirhouse.operators.transforms import add_constant
from weirhouse.plans.table_copies import run_selected_flows
from weirhouse.runner import main
from weirhouse.settings import read_environments, get_environment_settings
from weirhouse.sources import storage
from weirhouse.sources.run_log import Outcome, RunLog


@pytest.fixture
def log(spark, tmp_path):
    return RunLog(spark, f"{tmp_path}/log")


@pytest.fixture
def flow(tmp_path):
    return Flow(
        "numbers",
        lambda spark: spark.range(100, numPartitions=4),
        load=write_to(f"{tmp_path}/numbers"),
    )


def fail(_):
    raise OSError("no access")


def test_run_flow_applies_transforms_in_order_and_logs_run(spark, flow, log, tmp_path):
    transforms = [
        add_constant("step", "a"),
        lambda df: df.withColumn("step", concat("step", lit("b"))),
    ]
    run_flow(replace(flow, transforms=transforms), log)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/numbers"), [(i, "ab") for i in range(100)]
    )
    (entry,) = log.read().collect()
    assert entry.errors == {
        "DataProcessing": "No errors",
        "PipelineExecution": "No errors",
    }
    assert (entry.operation_metrics, entry.batch_id, entry.is_stream) == (
        {"rowsWritten": 100},
        0,
        False,
    )
    assert entry.duration_s > 0


@pytest.mark.parametrize(
    ("broken", "stage", "cause"),
    [
        ({"extract": fail}, "extract", "no access"),
        ({"transforms": [fail]}, "transform", "no access"),
        (
            {"transforms": [lambda df: None]},
            "transform",
            "The stage must return a DataFrame, not NoneType",
        ),
        ({"load": fail}, "load", "no access"),
    ],
)
def test_flow_error_reports_stage_and_cause(flow, log, broken, stage, cause):
    with pytest.raises(FlowError) as exc_info:
        run_flow(replace(flow, **broken), log, run_id=7)
    message = f"Error at 'numbers': Error during {stage} stage"
    assert json.loads(str(exc_info.value)) == {
        "message": message,
        "source": "numbers",
        "original_error": cause,
    }
    assert_rows_equal(
        extract_failure_causes(log.read()), [(7, "numbers", stage, 1, cause)]
    )


def test_nested_flow_error_is_wrapped_by_outer_flow(flow, log):
    inner_flow = Flow("inner", fail, load=fail)
    entries_df = run_flows(
        [replace(flow, load=lambda df: run_flow(inner_flow, log))], log, run_id=1
    )
    assert_rows_equal(
        extract_failure_causes(entries_df), [(1, "numbers", "load", 2, "no access")]
    )


def test_run_flows_continues_after_failures_and_returns_only_current_run_entries(
    flow, log
):
    flows = [Flow("broken", fail, load=fail), Flow("empty"), flow]
    run_flows(flows, log)
    entries_df = run_flows(flows, log)
    assert_rows_equal(
        build_run_summary(entries_df).select(
            "entity", "status", "stage_error", "num_rows"
        ),
        [
            ("broken", "failed", "Error during extract stage", None),
            ("empty", "failed", None, None),
            ("numbers", "ok", None, 100),
        ],
    )
    assert_rows_equal(
        build_flat_report(entries_df).select("position", "entity"),
        [(1, "broken"), (2, "empty"), (3, "numbers")],
    )
    assert log.read().count() == 6


def test_reading_log_by_run_id_scans_only_matching_files(flow, log):
    for run_id in (1, 11, 10**15):
        run_flow(flow, log, run_id)
    assert (len(log.read(1).inputFiles()), len(log.read().inputFiles())) == (1, 3)


def test_log_entry_is_overwritten_atomically(log, monkeypatch):
    def write_entry(n_rows):
        log.record(1, "flow", Outcome({"rows": n_rows}), duration_s=0, is_stream=False)

    def simulate_crash(stream):
        stream.close()
        raise OSError("killed")

    write_entry(1)
    write_entry(2)
    monkeypatch.setattr(storage, "closing", simulate_crash)
    with pytest.raises(OSError, match="killed"):
        write_entry(3)
    assert [entry.operation_metrics for entry in log.read().collect()] == [{"rows": 2}]


def test_duplicate_flow_names_are_rejected(flow, log):
    with pytest.raises(ValueError, match="same name"):
        run_flows([flow, flow], log)


def test_resume_skips_successful_flows(spark, flow, log, tmp_path):
    append_flow = replace(
        flow, entity="appended", load=write_to(f"{tmp_path}/appended", "append")
    )
    failing_flow = replace(
        append_flow, transforms=[lambda df: df.where("assert_true(id < 99) IS NULL")]
    )
    resume_flows([failing_flow, flow], log)
    mtimes_before = get_parquet_mtimes(tmp_path / "numbers")

    assert_rows_equal(
        build_run_summary(resume_flows([append_flow, flow], log)).select(
            "entity", "status"
        ),
        [("appended", "ok")],
    )
    assert resume_flows([append_flow, flow], log).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/appended").count() == 100
    assert get_parquet_mtimes(tmp_path / "numbers") == mtimes_before


def test_resume_runs_remaining_flows_after_interruption(flow, log):
    flows = [flow, replace(flow, entity="second")]
    run_flows(flows, log, run_id=1)
    run_flows(flows[:1], log, run_id=2)
    assert_rows_equal(
        resume_flows(flows, log, since_run_id=2).select("entity"), [("second",)]
    )


def test_only_selected_copy_flows_run(spark, lake, tmp_path):
    summary_df = run_selected_flows(spark, lake, str(tmp_path))
    row_counts = {
        name: len(read_records(lake, name)) for name in ("messages", "table_rows")
    }
    expected = [
        (name, "ok", name == "messages", n_rows) for name, n_rows in row_counts.items()
    ]
    assert_rows_equal(summary_df.where("duration_s >= 0").drop("duration_s"), expected)
    output_dirs = (tmp_path / "trusted").iterdir()
    assert {
        path.name: spark.read.parquet(str(path)).count() for path in output_dirs
    } == row_counts


def test_rerun_reports_target_row_counts(spark, tmp_path):
    message = (1, "a", None, None, None, None, None, datetime(2024, 5, 1))
    lake = write_lake(
        tmp_path / "lake", {"messages": [message] * 3, "table_rows": [(1, None, "{}")]}
    )
    run_selected_flows(spark, lake, f"{tmp_path}/out")
    rerun_summary_df = run_selected_flows(spark, lake, f"{tmp_path}/out")
    assert_rows_equal(
        rerun_summary_df.select("entity", "num_rows"),
        [("messages", 3), ("table_rows", 1)],
    )


def test_missing_settings_fail_before_any_flow_runs(
    spark, awkward_lake, tmp_path, monkeypatch
):
    with pytest.raises(
        ValueError, match="no settings for the environment 'production'"
    ):
        run_selected_flows(spark, awkward_lake, str(tmp_path), environment="production")
    monkeypatch.chdir(tmp_path)
    with pytest.raises(SystemExit):
        main(["weirhouse.plans.table_copies:copy_flows", "--env", "development"])
    assert not list(tmp_path.iterdir())


def test_settings_override_defaults_and_earlier_files(tmp_path):
    (tmp_path / "a.toml").write_text(
        '[default]\npath = "x"\ntrigger = {once = true, every = 1}\n[test]\npath = "y"'
    )
    (tmp_path / "b.toml").write_text("[test.trigger]\nevery = 5")
    environments = read_environments([tmp_path / "a.toml", tmp_path / "b.toml"])
    assert get_environment_settings("test", environments) == {
        "path": "y",
        "trigger": {"once": True, "every": 5},
    }


def test_command_line(spark, awkward_lake, tmp_path, capsys):
    output_settings = "".join(
        f'{name}_path = "{tmp_path}/{name}"\n'
        for name in ("trusted", "checkpoint", "run_log")
    )
    settings_toml = f'[default]\n{output_settings}[test]\nraw_path = "{awkward_lake}"\n[broken]\nraw_path = "{tmp_path}/nowhere"'
    (tmp_path / "settings.toml").write_text(settings_toml)
    arguments = [
        "weirhouse.plans.table_copies:copy_flows",
        "--settings",
        f"{tmp_path}/settings.toml",
    ]

    assert main([*arguments, "--env", "test"]) == 0
    assert [
        json.loads(line)["status"] for line in capsys.readouterr().out.splitlines()
    ] == ["ok"] * 4
    assert main([*arguments, "--env", "broken", "--entity", "table_rows"]) == 1
    assert (
        json.loads(capsys.readouterr().out)["stage_error"]
        == "Error during extract stage"
    )
