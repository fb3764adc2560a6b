"""Reporting, audit and failure recovery jobs based on the run log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirhouse.functions.times import timestamp_ntz_literal
from weirhouse.operators import lineage, run_reports
from weirhouse.operators.durations import DurationModel, filter_timed_runs
from weirhouse.plans.defaults import TRAINING_END
from weirhouse.session import spread
from weirhouse.sources.tables import read_table, read_tables
from weirhouse.sources.workspace import checkpoint


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log as a flat report, with each run's entries numbered in completion order."""
    return run_reports.build_flat_report(read_table(spark, data_dir, "run_log"))


def flow_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics per flow: runs, failures, runs with invalid files, rows written and mean duration."""
    return run_reports.compute_daily_health(read_table(spark, data_dir, "run_log"))


def flow_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's outages with their start time, consecutive failure count and recovery time."""
    return run_reports.find_outages(read_table(spark, data_dir, "run_log"))


def reported_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of all rejected files reported in the run log."""
    return run_reports.summarize_rejected_files(
        spread(read_table(spark, data_dir, "run_log"))
    )


def run_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed stage and root cause of each failed run."""
    return run_reports.extract_failure_causes(read_table(spark, data_dir, "run_log"))


def batch_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming runs that replayed a micro-batch or reset to an earlier batch ID after checkpoint loss."""
    return run_reports.find_batch_id_regressions(
        *read_tables(spark, data_dir, "run_log", "flows")
    )


def run_commit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a flow's logged row counts do not match its table's commit history."""
    return run_reports.find_row_count_mismatches(
        *read_tables(spark, data_dir, "run_log", "flows", "table_history")
    )


def flows_to_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flows whose latest run failed, along with all their downstream flows."""
    flows_df = lineage.with_failure_flag(
        *read_tables(spark, data_dir, "flows", "run_log")
    )
    return lineage.find_downstream_flows(flows_df, col("is_failing"))


def run_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p95 and p99 durations of each day's successful runs."""
    return run_reports.compute_daily_duration_quantiles(
        read_table(spark, data_dir, "run_log")
    )


def run_duration_forecast(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on runs finished before ``training_end`` and return actual and predicted durations for the rest."""
    runs_df, _ = checkpoint(filter_timed_runs(read_table(spark, data_dir, "run_log")))
    is_training = col("finished_at") < timestamp_ntz_literal(training_end)
    predictions_df = DurationModel.fit(runs_df.where(is_training)).predict(
        runs_df.where(~is_training)
    )
    return predictions_df.select("run_id", "entity", "duration_s", "predicted_s")
