"""Tests that approximations stay within their error bounds and models beat naive baselines on holdout data."""

import math
from collections import Counter, defaultdict
from statistics import fmean, median

from tests.helpers import assert_rows_equal, read_records, settings
from tests.lakes import write_lake
from weirhouse.plans import errors, feed, runs
from weirhouse.plans.defaults import TRAINING_END


def get_successful_entries(lake):
    entries = {
        (row["run_id"], row["entity"]): row for row in read_records(lake, "run_log")
    }.values()
    successes = (
        row
        for row in entries
        if (row["errors"] or {}).get("PipelineExecution") in (None, "No errors")
    )
    return [
        row
        for row in successes
        if row["duration_s"] is not None and math.isfinite(row["duration_s"])
    ]


def get_timed_entries(lake):
    entries_with_counts = (
        row
        for row in get_successful_entries(lake)
        if (row["operation_metrics"] or {}).get("rowsRead") is not None
    )
    return [
        row
        for row in entries_with_counts
        if row["duration_s"] > 0 and row["operation_metrics"]["rowsRead"] >= 0
    ]


def get_uncaptured_errors(lake):
    return list(
        {
            row["error_id"]: row
            for row in read_records(lake, "raised_errors")
            if not row["is_captured"]
        }.values()
    )


def test_column_profile(spark, lake):
    values_by_key = defaultdict(list)
    for row in read_records(lake, "messages"):
        for name in row.keys() - {"record_id", "received_at"}:
            values_by_key[row["received_at"].date().replace(day=1), name].append(
                row[name]
            )
    profile_df = feed.message_column_profile(spark, lake)
    expected = [
        (
            *key,
            len(values),
            values.count(None),
            values.count(""),
            max(map(len, set(values) - {None}), default=None),
        )
        for key, values in values_by_key.items()
    ]
    assert_rows_equal(profile_df.drop("n_distinct"), expected)
    for row in profile_df.collect():
        n_distinct = len(
            set(values_by_key[row.received_month, row.column_name]) - {None}
        )
        assert abs(row.n_distinct - n_distinct) <= 0.03 * n_distinct


def test_duration_percentiles(spark, lake):
    durations_by_day = defaultdict(list)
    for entry in get_successful_entries(lake):
        durations_by_day[entry["finished_at"].date()].append(entry["duration_s"])
    daily_stats = runs.run_duration_percentiles(spark, lake).collect()
    assert {row.run_date: row.n_runs for row in daily_stats} == {
        day: len(durations) for day, durations in durations_by_day.items()
    }
    for row in daily_stats:
        durations = durations_by_day[row.run_date]
        for quantile, estimate in (
            (0.5, row.p50_s),
            (0.95, row.p95_s),
            (0.99, row.p99_s),
        ):
            assert estimate in durations
            assert (
                fmean(duration < estimate for duration in durations) <= quantile + 0.001
            )
            assert (
                fmean(duration <= estimate for duration in durations)
                >= quantile - 0.001
            )


def test_every_holdout_run_gets_a_positive_finite_forecast(spark, lake):
    holdout_runs = [
        row for row in get_timed_entries(lake) if row["finished_at"] >= TRAINING_END
    ]
    forecast_df = runs.run_duration_forecast(spark, lake).where(
        "predicted_s > 0 AND predicted_s < double('inf')"
    )
    assert_rows_equal(
        forecast_df.drop("predicted_s"),
        [(row["run_id"], row["entity"], row["duration_s"]) for row in holdout_runs],
    )


def test_forecast_beats_median_baseline_and_is_deterministic(spark, sample_lake):
    baseline = median(
        row["duration_s"]
        for row in get_timed_entries(sample_lake)
        if row["finished_at"] < TRAINING_END
    )
    forecast = sorted(runs.run_duration_forecast(spark, sample_lake).collect())
    log_mae = fmean(abs(math.log(row.predicted_s / row.duration_s)) for row in forecast)
    assert log_mae <= 0.3 * fmean(
        abs(math.log(baseline / row.duration_s)) for row in forecast
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            sorted(runs.run_duration_forecast(spark, sample_lake).collect()) == forecast
        )


def test_every_holdout_error_is_classified(spark, lake):
    holdout_ids = [
        (row["error_id"],)
        for row in get_uncaptured_errors(lake)
        if row["raised_at"] >= TRAINING_END
    ]
    predictions_df = errors.error_triage_model(spark, lake).where(
        "predicted_triage IS NOT NULL"
    )
    assert_rows_equal(
        predictions_df.where("confidence BETWEEN 0 AND 1").select("error_id"),
        holdout_ids,
    )


def test_triage_beats_majority_class_baseline_without_label_leakage(
    spark, sample_lake, tmp_path
):
    rows = get_uncaptured_errors(sample_lake)
    training_label_counts = Counter(
        row["triage"]
        for row in rows
        if row["triage"] and row["raised_at"] < TRAINING_END
    )
    holdout_labels = {
        row["error_id"]: row["triage"]
        for row in rows
        if row["triage"] and row["raised_at"] >= TRAINING_END
    }
    predictions = errors.error_triage_model(spark, sample_lake).collect()
    n_misclassified = sum(
        row.predicted_triage != holdout_labels[row.error_id]
        for row in predictions
        if row.error_id in holdout_labels
    )
    assert n_misclassified <= 0.5 * sum(
        label != training_label_counts.most_common(1)[0][0]
        for label in holdout_labels.values()
    )

    relabelled = [
        tuple(
            (
                row | {"triage": "new"} if row["error_id"] in holdout_labels else row
            ).values()
        )
        for row in rows
    ]
    assert_rows_equal(
        errors.error_triage_model(
            spark, write_lake(tmp_path, {"raised_errors": relabelled})
        ),
        predictions,
    )


def test_models_fit_single_row_and_predict_null_without_training_data(spark, tmp_path):
    training_time = TRAINING_END.replace(day=1)
    entries = [
        (1, "a", {"rowsRead": 5}, None, 0, 2.0, training_time),
        (2, "b", {"rowsRead": 9}, None, 0, 3.0, TRAINING_END),
    ]
    error_rows = [
        (i, None, None, raised_at, False, None, None, "code")
        for i, raised_at in enumerate([training_time, TRAINING_END])
    ]
    lake = write_lake(tmp_path, {"run_log": entries, "raised_errors": error_rows})
    assert math.isclose(
        runs.run_duration_forecast(spark, lake).first().predicted_s, 2.0, rel_tol=0.01
    )
    assert_rows_equal(errors.error_triage_model(spark, lake), [(1, "code", 1.0)])
    assert_rows_equal(
        runs.run_duration_forecast(spark, lake, training_time),
        [(1, "a", 2.0, None), (2, "b", 3.0, None)],
    )
    assert_rows_equal(
        errors.error_triage_model(spark, lake, training_time),
        [(0, None, None), (1, None, None)],
    )


def test_triage_supports_high_cardinality_labels(spark, tmp_path):
    labels = [
        "".join(chr(ord("a") + int(digit)) for digit in f"{i:03}") for i in range(600)
    ]
    error_rows = [
        (
            2 * i + is_holdout,
            None,
            None,
            raised_at,
            False,
            None,
            f"Fault {label}",
            label,
        )
        for i, label in enumerate(labels)
        for is_holdout, raised_at in enumerate(
            [TRAINING_END.replace(day=1), TRAINING_END]
        )
    ]
    predictions_df = errors.error_triage_model(
        spark, write_lake(tmp_path, {"raised_errors": error_rows})
    )
    assert_rows_equal(
        predictions_df.drop("confidence"),
        [(2 * i + 1, label) for i, label in enumerate(labels)],
    )
