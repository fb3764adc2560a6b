"""Run log reports. Each entry represents one run of one entity, and the log may contain duplicate entries."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from weirhouse.functions import errors
from weirhouse.functions.json_text import parse_labelled_lists, extract_string_fields
from weirhouse.functions.times import truncate_to_hour, format_timestamp
from weirhouse.operators.history import compute_daily_rows_committed
from weirhouse.operators.timelines import (
    Timeline,
    count_before,
    previous_non_null,
    group_consecutive_rows,
)
from weirhouse.sources.run_log import logged_count_columns

HOURLY_FAILURES_SCHEMA = (
    "hour_start timestamp_ntz, n_runs bigint, n_failed bigint, n_failed_flows bigint"
)

_RUN_ORDER = ["finished_at", "run_id"]
_QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def _is_failed() -> Column:
    return errors.has_failed(col("errors"))


def _run_date() -> Column:
    return col("finished_at").cast("date")


def _rows_written() -> Column:
    return coalesce(col("operation_metrics")["rowsWritten"], lit(0))


def successful_duration() -> Column:
    """Return an entry's duration, or null if the run failed or the duration is not finite."""
    return when(~_is_failed() & (F.abs("duration_s") < float("inf")), col("duration_s"))


def deduplicate_entries(run_log: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Return distinct entries with ``columns``, which are projected first to avoid shuffling long error messages."""
    return run_log.select(
        "run_id", "entity", *(expr.alias(name) for name, expr in columns.items())
    ).distinct()


def build_run_summary(entries_df: DataFrame) -> DataFrame:
    """Flatten the entries just logged by a run's flows into the summary that the run publishes."""
    execution_error = errors.execution_error(col("errors"))
    return entries_df.select(
        "run_id",
        "entity",
        errors.run_status(col("errors")).alias("status"),
        "is_stream",
        errors.extract_stage_message(
            extract_string_fields(execution_error, "message")["message"]
        ).alias("stage_error"),
        when(~_is_failed(), _rows_written()).alias("num_rows"),
        errors.data_error(col("errors")).alias("data_error"),
        execution_error.alias("execution_error"),
        "batch_id",
        "duration_s",
        format_timestamp(col("finished_at")).alias("finished_at"),
    )


def build_flat_report(run_log: DataFrame) -> DataFrame:
    """Return each entry with its position in the run, defaults for missing values and a formatted timestamp."""
    flat_df = run_log.select(
        "run_id",
        "entity",
        "finished_at",
        errors.data_error(col("errors")).alias("data_error"),
        errors.execution_error(col("errors")).alias("execution_error"),
        coalesce("batch_id", lit(0)).alias("batch_id"),
        coalesce("duration_s", lit(0.0)).alias("duration_s"),
        *logged_count_columns("rowsRead", "rowsWritten"),
    )
    timeline = (
        Timeline.of(flat_df, ["run_id"], ["finished_at", "entity"])
        .scan(n_earlier=count_before())
        .distinct()
    )
    return timeline.rows().select(
        "run_id",
        "entity",
        (col("n_earlier") + 1).cast("int").alias("position"),
        format_timestamp(col("finished_at")).alias("logged_at"),
        *flat_df.drop("run_id", "entity", "finished_at").columns,
    )


def compute_daily_health(run_log: DataFrame) -> DataFrame:
    """Aggregate runs, failures, runs with validation errors, rows written and mean duration per entity and day."""
    columns = {
        "run_date": _run_date(),
        "failed": _is_failed(),
        "met_bad_files": errors.has_validation_errors(col("errors")),
        "rows_written": _rows_written(),
        "duration_s": successful_duration(),
    }
    return (
        deduplicate_entries(run_log, columns)
        .groupBy("entity", "run_date")
        .agg(
            count("*").alias("n_runs"),
            count_if("failed").alias("n_failed"),
            count_if("met_bad_files").alias("n_with_bad_files"),
            F.sum("rows_written").alias("rows_written"),
            avg("duration_s").alias("mean_duration_s"),
        )
    )


def entries_by_hour(run_log: DataFrame) -> DataFrame:
    """Project a batch or streaming run log to ``(hour_start, run_id, entity, failed)``."""
    hour_start = truncate_to_hour(col("finished_at")).alias("hour_start")
    return run_log.select(hour_start, "run_id", "entity", _is_failed().alias("failed"))


def count_hourly_failures(entries_df: DataFrame) -> DataFrame:
    """Count runs, failures and failed flows per hour. Expects deduplicated ``entries_by_hour`` output."""
    return entries_df.groupBy("hour_start").agg(
        count("*").alias("n_runs"),
        count_if("failed").alias("n_failed"),
        count_distinct(when(col("failed"), col("entity"))).alias("n_failed_flows"),
    )


def find_outages(run_log: DataFrame) -> DataFrame:
    """Return each streak of consecutive failures per entity, with its recovery time."""
    streaks_df = group_consecutive_rows(
        run_log.withColumn("failed", _is_failed()), ["entity"], _RUN_ORDER, "failed"
    )
    return streaks_df.where("failed").select(
        "entity",
        col("first.run_id").alias("first_run_id"),
        col("first.finished_at").alias("first_failed_at"),
        col("last.finished_at").alias("last_failed_at"),
        col("n_rows").alias("n_failed"),
        col("next.finished_at").alias("recovered_at"),
    )


def summarize_rejected_files(
    run_log: DataFrame, bad_files_df: DataFrame | None = None
) -> DataFrame:
    """Summarize validation reports into a run count and first and last report times per entity, file and message.

    An entry either lists its files inline or references rows in ``bad_files_df`` (see ``RunLog.bad_files``).
    """
    report = errors.data_error(col("errors"))
    error_groups = inline(parse_labelled_lists(report, "message", "files"))
    reported_df = (
        run_log.where(report != errors.NO_ERRORS)
        .select(
            "run_id", "entity", col("finished_at").alias("reported_at"), error_groups
        )
        .withColumn("file_path", explode("files"))
        .drop("files")
    )
    return (
        (reported_df if bad_files_df is None else reported_df.unionByName(bad_files_df))
        .groupBy("entity", "file_path", "message")
        .agg(
            count_distinct("run_id").alias("n_runs"),
            F.min("reported_at").alias("first_reported_at"),
            F.max("reported_at").alias("last_reported_at"),
        )
    )


def extract_failure_causes(run_log: DataFrame) -> DataFrame:
    """Extract the failed stage and root cause from each failed entry's nested error."""
    failures_df = deduplicate_entries(
        run_log.where(_is_failed()), {"failure": errors.execution_error(col("errors"))}
    )
    return failures_df.withColumn(
        "failure", errors.unwrap_failure(col("failure"))
    ).select(
        "run_id",
        "entity",
        errors.failed_stage(col("failure.message")).alias("failed_stage"),
        "failure.n_levels",
        "failure.root_error",
    )


def find_batch_id_regressions(run_log: DataFrame, flows_df: DataFrame) -> DataFrame:
    """Return the streaming flow entries whose batch ID repeated (``replay``) or decreased (``reset``)."""
    batch_id = col("batch_id")
    previous_entry = col("before")
    batches_df = run_log.where(batch_id.isNotNull()).select(
        "entity", *_RUN_ORDER, "batch_id", _is_failed().alias("failed")
    )
    # Join the flows last: joining before the timeline would shuffle all rows of a hot entity into a single task.
    return (
        Timeline.of(batches_df, ["entity"], _RUN_ORDER)
        .distinct()
        .scan(before=previous_non_null(struct("batch_id", "failed")))
        .rows()
        .where(batch_id <= previous_entry["batch_id"])
        .join(flows_df.where("is_stream"), "entity", "left_semi")
        .select(
            "entity",
            "run_id",
            "batch_id",
            previous_entry["batch_id"].alias("previous_batch_id"),
            when(batch_id == previous_entry["batch_id"], "replay")
            .otherwise("reset")
            .alias("finding"),
            previous_entry["failed"].alias("after_failure"),
        )
    )


def find_row_count_mismatches(
    run_log: DataFrame, flows_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return the days on which a flow's logged row count differs from the row count committed to its table."""
    logged_df = (
        deduplicate_entries(
            run_log, {"load_date": _run_date(), "rows_written": _rows_written()}
        )
        .groupBy("entity", "load_date")
        .agg(F.sum("rows_written").alias("logged_rows"))
        .join(flows_df.select("entity"), "entity")
    )
    committed_df = (
        compute_daily_rows_committed(history_df)
        .join(flows_df.select("entity", "table_id"), "table_id")
        .drop("table_id")
    )
    return (
        logged_df.join(committed_df, ["entity", "load_date"], "full")
        .fillna(0, ["logged_rows", "committed_rows"])
        .withColumn("difference", col("logged_rows") - col("committed_rows"))
        .where(col("difference") != 0)
    )


def compute_daily_duration_quantiles(run_log: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 durations of successful runs per day, using fixed-size sketches."""
    columns = {"run_date": _run_date(), "duration_s": successful_duration()}
    quantiles = percentile_approx(
        "duration_s", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        deduplicate_entries(run_log, columns)
        .where(col("duration_s").isNotNull())
        .groupBy("run_date")
        .agg(
            count("*").alias("n_runs"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
