"""SparkSession setup for standalone runs, plus helpers for parallelism and broadcast sizing."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, octet_length

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

BROADCAST_BYTES = 64 * 1024**2

_MAX_CONCURRENT_ACTIONS = 8
_ROW_OVERHEAD_BYTES = 64


def build_session(
    name: str = "weirhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def task_count(spark: SparkSession) -> int:
    """Return the task count for a wide stage: the larger of the shuffle partition count and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work, such as decoding whole files.

    A scan with few row groups runs in few tasks regardless of the core count. A scan that already has more
    partitions than cores is returned unchanged, so the shuffle never covers more than one wave of tasks.
    """
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan if scan.rdd.getNumPartitions() > n_cores else scan.repartition(n_cores)


def estimate_broadcast_size(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``columns`` in bytes."""
    row_text = concat_ws(",", *(col(name).cast("string") for name in columns))
    return coalesce(F.sum(octet_length(row_text) + _ROW_OVERHEAD_BYTES), lit(0))


def can_broadcast(keys_df: DataFrame) -> bool:
    """Return whether a DataFrame of keys is small enough to broadcast. Measuring it costs a scan but no shuffle.

    Spark's own estimate is based on file sizes, which is unreliable for a single narrow column or a filtered subset.
    """
    return (
        keys_df.agg(estimate_broadcast_size(keys_df.columns)).first()[0]
        <= BROADCAST_BYTES
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave cores idle.

    Waits for every action to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
