"""Common transforms for both batch and streaming DataFrames."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit

from weirhouse.functions.times import timestamp_ntz_literal, utc_now
from weirhouse.operators.flows import Transform


def add_constant(name: str, value: str | float | bool | date) -> Transform:
    """Return a transform that adds a literal column."""
    return lambda df: df.withColumn(name, lit(value))


def add_ingestion_time(name: str, run_time: datetime | None = None) -> Transform:
    """Return a transform that adds ``run_time`` as a column, defaulting to the UTC time at which the flow runs."""
    return lambda df: df.withColumn(name, timestamp_ntz_literal(run_time or utc_now()))


def select_columns(*columns: str) -> Transform:
    """Return a transform that selects the given columns."""
    return lambda df: df.select(*columns)


def drop_columns(*columns: str) -> Transform:
    """Return a transform that drops the given columns."""
    return lambda df: df.drop(*columns)


def filter_rows(condition: Column) -> Transform:
    """Return a transform that filters out rows where ``condition`` is false or null."""
    return lambda df: df.where(condition)
