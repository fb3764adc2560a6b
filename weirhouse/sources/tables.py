"""Data lake table readers. Schemas are declared, never inferred, so a column missing from a file reads as null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from weirhouse.functions.times import to_utc_ntz
from weirhouse.sources.storage import (
    Schema,
    escape_glob,
    as_struct,
    column_names,
    is_file,
    relative_file_path,
)

# Timestamps have no time zone and are interpreted as UTC.
SCHEMAS = {
    "messages": """record_id bigint, comunicacion_id string, user_id string, fecha string, estado string,
        canal string, detalle string, received_at timestamp_ntz""",
    "trusted_messages": """comunicacion_id string, user_id string, fecha string, estado string,
        received_at timestamp_ntz""",
    "csv_files": "file_path string, updated_at timestamp_ntz, file_bytes binary",
    "parquet_files": "file_path string, updated_at timestamp_ntz, file_bytes binary",
    "flows": """entity string, table_id bigint, file_format string, is_stream boolean, raw_path string,
        trusted_path string, error_path string, days_back int, required_schema string""",
    "object_listing": """object_name string, bucket_name string, revision bigint, size_bytes bigint,
        updated_at timestamp_ntz, checksum string""",
    "table_history": """table_id bigint, commit_version bigint, committed_at timestamp_ntz, operation string,
        operation_metrics map<string,string>""",
    "table_rows": "table_id bigint, loaded_at timestamp_ntz, row_json string",
    "table_schemas": "table_id bigint, commit_version bigint, schema_json string",
    "run_log": """run_id bigint, entity string, operation_metrics map<string,bigint>, errors map<string,string>,
        batch_id bigint, duration_s double, finished_at timestamp_ntz""",
    "raised_errors": """error_id bigint, cause_id bigint, entity string, raised_at timestamp_ntz,
        is_captured boolean, error_source string, error_text string, triage string""",
}

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"

# Process a backlog in micro-batches of about this size to limit reprocessing after a restart.
MICRO_BATCH_BYTES = 256 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which is either a Parquet file or a directory of Parquet files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: Schema | None = None
) -> DataFrame:
    """Read a table with its declared schema, or with ``schema`` if one is given."""
    return spark.read.schema(SCHEMAS[name] if schema is None else schema).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables with their declared schemas."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: Schema,
    batch_bytes: int | None = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, processing each file once regardless of its age.

    If ``batch_bytes`` is None, all pending files are processed in a single micro-batch.
    """
    if is_file(spark, path):
        # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
        parent, separator, file_name = path.rpartition("/")
        path = parent + separator + "{" + escape_glob(file_name) + "}"
    read_schema = as_struct(schema)
    return (
        _file_stream(spark, batch_bytes)
        .schema(read_schema)
        .parquet(path)
        .select(*column_names(read_schema))
    )


def stream_landed_files(
    spark: SparkSession, landing_dir: str, batch_bytes: int | None = MICRO_BATCH_BYTES
) -> DataFrame:
    """Read the files that arrive under ``landing_dir`` as a stream of landed files, ready for validation.

    Spark skips empty files and those whose names start with ``_`` or ``.``. To validate those too, pass the result of
    ``list_files`` to a ``ScheduledIngestion`` instead.
    """
    files_df = _file_stream(spark, batch_bytes).load(
        landing_dir, "binaryFile", _BINARY_FILE, recursiveFileLookup=True
    )
    return files_df.select(
        relative_file_path(spark, landing_dir).alias("file_path"),
        to_utc_ntz(files_df["modificationTime"]).alias("updated_at"),
        files_df["content"].alias("file_bytes"),
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: Schema | None = None,
    batch_bytes: int | None = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a stream, with its declared schema or with ``schema``."""
    return stream_parquet(
        spark, table_path(data_dir, name), schema or SCHEMAS[name], batch_bytes
    )


def _file_stream(spark: SparkSession, batch_bytes: int | None) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
