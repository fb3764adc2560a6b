"""Scratch directories in the shared storage configured by ``spark.checkpoint.dir``.

Intermediate results are written there rather than cached, so they survive executor loss.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from weirhouse.sources.storage import hadoop_location, write_folder

logger = logging.getLogger(__name__)


class _ScratchState:
    """Tracks the tables of the innermost ``scratch`` block. Unlike a bare ContextVar, it can be pickled with a task."""

    def __init__(self) -> None:
        self.tables: ContextVar[list[str]] = ContextVar("scratch_tables")

    def __reduce__(self) -> tuple[type, tuple]:
        return type(self), ()


_state = _ScratchState()


def shared_root(spark: SparkSession) -> str:
    """Return the shared root directory. If none is configured, only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="weirhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{shared_root(spark)}/weirhouse/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame, **measures: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` to truncate lineage; return the result with its row count (``"rows"``) and ``measures``."""
    shared_root(rows.sparkSession)
    observation = Observation()
    aggregates = {"rows": count(lit(1)), **measures}
    checkpointed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    ).checkpoint()
    return checkpointed_df, observation.get


def store(rows: DataFrame, **measures: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``checkpoint``, but write Parquet so that later steps get column pruning and accurate size statistics."""
    path = new_scratch_path(rows.sparkSession, "step")
    _state.tables.get([]).append(path)
    metrics = write_folder(rows, path, mode="error", measures=measures)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metrics


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``store`` created within the block, even if the block raises.

    Results read from those tables lazily, so write them before the block exits. Cleanup failures are only logged,
    since they must not trigger a retry of work that has already completed.
    """
    scratch_paths: list[str] = []
    token = _state.tables.set(scratch_paths)
    try:
        yield
    finally:
        _state.tables.reset(token)
        for path in scratch_paths:
            try:
                filesystem, location = hadoop_location(spark, path)
                filesystem.delete(location, True)
            except Py4JError as error:
                logger.warning("The working table %s was not removed: %s", path, error)
