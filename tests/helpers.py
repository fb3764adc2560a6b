"""Test helpers for comparing results and inspecting Spark execution."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def _normalise_value(value: Any) -> Any:
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, dict):
        return tuple(map(_normalise_value, value.values()))
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual_counts = Counter(map(_normalise_value, actual.collect()))
    expected_counts = Counter(map(_normalise_value, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} lacking: {missing[:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, lake: str) -> int:
    """Assert that column names and rows match a DuckDB query over the same tables, and return the row count."""
    with duckdb.connect() as connection:
        for table in Path(lake).glob("*.parquet"):
            connection.read_parquet(
                f"{table}/*.parquet" if table.is_dir() else str(table)
            ).create_view(table.stem)
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        expected_rows = expected.fetchall()
    assert_rows_equal(actual, expected_rows)
    return len(expected_rows)


def read_records(lake: str, table: str) -> list[dict]:
    """Read a table into a list of dicts with PyArrow, bypassing Spark."""
    return pq.read_table(f"{lake}/{table}.parquet").to_pylist(maps_as_pydicts="strict")


def write_files(
    root: str | Path,
    files: Mapping[str, bytes],
    modified_at: datetime = datetime(2024, 5, 29),
) -> str:
    """Write files under ``root`` with the given UTC modification time and return the root path."""
    for name, content in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (modified_at.replace(tzinfo=UTC).timestamp(),) * 2)
    return str(root)


def get_parquet_mtimes(root: str | Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``root``, for detecting rewrites."""
    return {file: file.stat().st_mtime_ns for file in Path(root).rglob("[!.]*.parquet")}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session configs. On exit they revert to their defaults, not to their previous values."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def _executed_operators(df: DataFrame) -> Iterator[Any]:
    def walk(node: Any) -> Iterator[Any]:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk(node.plan())
        else:
            yield node
            for index in range(children.size()):
                yield from walk(children.apply(index))

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan())


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan, one operator per line, excluding subqueries."""
    return "\n".join(node.simpleString(100) for node in _executed_operators(df))


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total shuffle records written by its final physical plan."""
    shuffles = (
        node for node in _executed_operators(df) if node.nodeName() == "Exchange"
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs triggered by ``action``."""
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group_id, "counted")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))
