"""Model a flow's run duration as a function of its input size.

The model is ``log(duration) = intercept + slope * log(1 + rows / knee) + effect``. Below ``knee`` rows, fixed overhead
dominates the duration. Each flow has its own effect, which is shrunk towards 0 when the flow has few runs.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    least,
    lit,
    log,
    log1p,
    rint,
    signum,
    when,
)

from weirhouse.operators.groups import join_aggregate
from weirhouse.operators.run_reports import deduplicate_entries, successful_duration

_KNEES = tuple(10.0**power for power in range(7))
# Shrinkage prior: each flow's effect is estimated as if it had this many additional runs of the average flow.
_PRIOR_RUNS = 0.25
# The slope is estimated from within-flow variation; between-flow variation matters only when that is negligible.
_BETWEEN_FLOWS_WEIGHT = 0.01
# Below this variance in input size the slope cannot be estimated and is set to 0.
_MIN_VARIANCE = 0.005
_QUANTIZATION_STEP = 2.0**-14
# Keeps exp() from underflowing to 0 or overflowing to infinity.
_MAX_LOG_SECONDS = 700.0


def filter_timed_runs(run_log: DataFrame) -> DataFrame:
    """Return the deduplicated successful runs with a positive duration and a non-negative ``rows_read``."""
    columns = {
        "finished_at": col("finished_at"),
        "rows_read": col("operation_metrics")["rowsRead"],
        "duration_s": successful_duration(),
    }
    return deduplicate_entries(run_log, columns).where(
        "duration_s > 0 AND rows_read >= 0"
    )


def _exact_sum(value: Column) -> Column:
    """Sum values quantised to a small step. Doubles add these exactly, so the result is independent of row order."""
    return F.sum(rint(value / _QUANTIZATION_STEP)) * _QUANTIZATION_STEP


def _log_scaled_size(knee: Column | float) -> Column:
    return log1p(col("rows_read") / knee)


def _fit_best_curve(runs: DataFrame) -> Row | None:
    """Fit intercept and slope for every knee by least squares, in one pass, and return the best fit."""
    x, y, n = col("x"), col("y"), col("n")
    points = runs.withColumn("knee", explode(lit(list(_KNEES))))
    points = points.withColumns(
        {"x": _log_scaled_size(col("knee")), "y": log("duration_s")}
    )
    moments = {"x": x, "y": y, "xx": x * x, "xy": x * y}
    flow_stats = points.groupBy("knee", "entity").agg(
        count("*").alias("n"),
        *(_exact_sum(value).alias(name) for name, value in moments.items())
    )

    def sum_cross_deviations(product_col: str, other: Column) -> Column:
        within_flows = _exact_sum(col(product_col) - x * other / n)
        overall = _exact_sum(col(product_col)) - _exact_sum(x) * _exact_sum(
            other
        ) / F.sum(n)
        return within_flows + _BETWEEN_FLOWS_WEIGHT * overall

    s_xy = sum_cross_deviations("xy", y)
    s_xx = sum_cross_deviations("xx", x)
    slope = when(s_xx > _MIN_VARIANCE * F.sum(n), s_xy / s_xx).otherwise(0.0)
    curves = flow_stats.groupBy("knee").agg(
        ((_exact_sum(y) - slope * _exact_sum(x)) / F.sum(n)).alias("intercept"),
        slope.alias("slope"),
        (slope * s_xy).alias("explained"),
    )
    return curves.orderBy(desc("explained"), "knee").first()


@dataclass(frozen=True)
class DurationModel:
    """A duration model with a shared ``curve`` (an expression over ``rows_read``) and a per-flow ``effect`` table."""

    curve: Column
    effects: DataFrame

    @classmethod
    def fit(cls, runs: DataFrame) -> Self:
        """Fit the model to the output of ``filter_timed_runs``. With no runs, the model predicts null."""
        best_fit = _fit_best_curve(runs)
        curve = (
            lit(None).cast("double")
            if best_fit is None
            else best_fit.intercept + best_fit.slope * _log_scaled_size(best_fit.knee)
        )
        effect = _exact_sum(log("duration_s") - curve) / (count("*") + _PRIOR_RUNS)
        return cls(curve, runs.groupBy("entity").agg(effect.alias("effect")))

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted_s`` based on ``entity`` and ``rows_read``. Unseen flows are treated as average (effect 0)."""
        log_seconds = self.curve + coalesce("effect", lit(0.0))
        clamped_log_seconds = signum(log_seconds) * least(
            F.abs(log_seconds), lit(_MAX_LOG_SECONDS)
        )
        joined_df = join_aggregate(runs, self.effects, ["entity"], "left")
        return joined_df.select(
            *runs.columns, exp(clamped_log_seconds).alias("predicted_s")
        )
