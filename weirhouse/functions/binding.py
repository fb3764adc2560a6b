"""Helpers to evaluate an expensive expression once per row where Spark would otherwise recompute it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` with ``value`` evaluated once per row.

    Spark re-evaluates a subexpression for every reference inside a lambda or a filter, which is expensive when it
    parses a document or splits a file.
    """
    return transform(array(value), lambda x: body(x))[0]


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters and projections reuse instead of re-evaluating ``value``.

    A generator (``explode_outer``) blocks pushdown of expressions that reference the column; filters on other columns
    are still pushed down. The value is computed first because a Python UDF inside a generator breaks column pruning.
    """
    return df.withColumn(name, value).withColumn(name, explode_outer(array(name)))
