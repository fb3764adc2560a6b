"""Read and write Parquet folders on any file system accessible to Spark."""

import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from typing import Any, Literal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    length,
    lit,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirhouse.session import task_count

Schema = StructType | str
WriteMode = Literal["overwrite", "overwrite_partitions", "append", "error"]


def as_struct(schema: Schema) -> StructType:
    """Return ``schema`` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def column_names(schema: StructType) -> list[str]:
    """Return backtick-quoted column names, so that a select does not treat dots as nested field access."""
    return ["`" + name.replace("`", "``") + "`" for name in schema.names]


def hadoop_location(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for ``path`` via the JVM, since PySpark has no API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = hadoop_location(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    filesystem, hadoop_path = hadoop_location(spark, path)
    return filesystem.isFile(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape Hadoop glob characters so that ``path`` is matched literally."""
    return re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path)


def rename(
    spark: SparkSession, draft: str, path: str, *, replace: bool = False
) -> None:
    """Atomically rename ``draft`` to ``path``. Raises FileExistsError if ``path`` exists, unless ``replace`` is set."""
    filesystem, target = hadoop_location(spark, path)
    _, source = hadoop_location(spark, draft)
    if not filesystem.exists(target) and filesystem.rename(source, target):
        return
    if not replace:
        raise FileExistsError(path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(filesystem.getUri(), filesystem.getConf()).rename(
        source, target, overwrite
    )


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return a column with each row's source file path, relative to the scanned ``folder``."""
    filesystem, root = hadoop_location(spark, folder)
    n_slashes = filesystem.makeQualified(root).toString().rstrip("/").count("/") + 1
    uri = col("_metadata.file_path")
    encoded_path = substr(uri, length(substring_index(uri, "/", n_slashes)) + 2)
    # Spark reports file paths as URIs, where "+" does not mean a space. This runs per row, so decode only if needed.
    decoded_path = url_decode(F.replace(encoded_path, lit("+"), lit("%2B")))
    return when(encoded_path.contains("%"), decoded_path).otherwise(encoded_path)


def read_folder(
    spark: SparkSession, path: str, schema: Schema, **options: str | bool
) -> DataFrame:
    """Read exactly the columns in ``schema`` from a Parquet folder, or return an empty DataFrame if it is missing."""
    read_schema = as_struct(schema)
    if not exists(spark, path):
        return _empty_dataframe(spark, read_schema)
    df = spark.read.schema(read_schema).options(**options).parquet(path)
    return (
        df if df.columns == read_schema.names else df.select(*column_names(read_schema))
    )


def read_matching(
    spark: SparkSession, folder: str, pattern: str, schema: Schema
) -> DataFrame:
    """Read Parquet files matching a Hadoop glob relative to ``folder``, or return an empty DataFrame if none match."""
    filesystem, glob_path = hadoop_location(spark, f"{escape_glob(folder)}/{pattern}")
    if not filesystem.globStatus(glob_path):
        return _empty_dataframe(spark, as_struct(schema))
    return spark.read.schema(schema).parquet(glob_path.toString())


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .limit(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
    )


def write_folder(
    rows: DataFrame,
    path: str,
    *,
    mode: WriteMode = "overwrite",
    partition_by: Sequence[str] = (),
    small_partitions: bool = False,
    measures: Mapping[str, Column] | None = None,
    keep: Column | None = None,
    drop: Sequence[str] = (),
) -> dict[str, Any]:
    """Write ``rows`` as Parquet; return the written row count under ``"rows"``, plus the ``measures`` aggregates.

    Metrics are observed in the write stage, so they need no second pass and retried tasks are not double-counted.
    Rows that fail the ``keep`` predicate and the columns in ``drop`` are visible to ``measures`` but not written.

    Partitioned writes are rebalanced by size: small partitions become one file each and skewed ones are split across
    tasks. Use ``small_partitions`` when file creation dominates the cost; it distributes the partitions across all
    tasks regardless of data size.
    """
    if small_partitions:
        rows = rows.repartition(task_count(rows.sparkSession), *partition_by)
    elif partition_by:
        rows = rows.hint("rebalance", *partition_by)
    keep = lit(True) if keep is None else keep
    aggregates = {"rows": count_if(keep), **(measures or {})}
    observation = Observation()
    is_dynamic_overwrite = mode == "overwrite_partitions"
    (
        rows.observe(
            observation, *(value.alias(name) for name, value in aggregates.items())
        )
        .where(keep)
        .drop(*drop)
        .write.mode("overwrite" if is_dynamic_overwrite else mode)
        .option(
            "partitionOverwriteMode", "dynamic" if is_dynamic_overwrite else "static"
        )
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return observation.get


def write_record(
    spark: SparkSession,
    path: str,
    schema: Schema,
    record: Mapping[str, Any],
    *,
    replace: bool,
) -> None:
    """Write a single-row Parquet file to ``path``. Raises FileExistsError if it exists, unless ``replace`` is set.

    No Spark job is started, so a log entry can still be written after a cluster failure. The file is written
    to a hidden temporary path and then renamed, so readers of the folder never see a partial file.
    """
    buffer = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_pylist([record], to_arrow_schema(as_struct(schema))), buffer
    )

    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    filesystem, hadoop_path = hadoop_location(spark, temp_path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(buffer.getvalue().to_pybytes())
    rename(spark, temp_path, path, replace=replace)


def read_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the row that ``write_record`` wrote to ``path``."""
    filesystem, hadoop_path = hadoop_location(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    return (
        pq.ParquetFile(pa.BufferReader(content))
        .read()
        .to_pylist(maps_as_pydicts="strict")[0]
    )
