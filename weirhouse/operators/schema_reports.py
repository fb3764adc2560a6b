"""Field catalogs and drift reports for nested schemas, from table schema history and Parquet footers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, inline, lower, struct

from weirhouse.functions.binding import with_column_evaluated_once
from weirhouse.functions.schemas import diff_schemas, parse_schema_fields
from weirhouse.operators.groups import find_hot_keys, join_aggregate, get_latest_per_key
from weirhouse.operators.timelines import Timeline, previous_non_null
from weirhouse.sources.parquet_files import ParquetFormat, read_footers

# Approximate number of fields per schema.
_TYPICAL_FIELD_COUNT = 10


def _flatten_schema_column(df: DataFrame, schema_column: str, name: str) -> DataFrame:
    """Replace a JSON schema column with its flattened fields in ``name``, dropping rows with a malformed schema."""
    return (
        with_column_evaluated_once(df, name, parse_schema_fields(col(schema_column)))
        .dropna(subset=name)
        .drop(schema_column)
    )


def _parse_valid_schemas(schemas_df: DataFrame) -> DataFrame:
    return _flatten_schema_column(schemas_df, "schema_json", "fields")


def get_current_schemas(schemas_df: DataFrame) -> DataFrame:
    """Return the flattened ``fields`` of each table's latest valid schema."""
    return get_latest_per_key(
        _parse_valid_schemas(schemas_df), ["table_id"], ["commit_version"]
    )


def build_field_catalog(schemas_df: DataFrame) -> DataFrame:
    """Return every field in each table's current schema with its dotted path, including parent fields."""
    fields_df = get_current_schemas(schemas_df).select(
        "table_id", "commit_version", inline("fields")
    )
    return fields_df.select(
        "table_id",
        "commit_version",
        "field_path",
        "depth",
        col("type_name").alias("field_type"),
        "is_nullable",
    )


def find_schema_mismatches(flows_df: DataFrame, schemas_df: DataFrame) -> DataFrame:
    """Return the fields that differ between each flow's ``required_schema`` and its table's current schema."""
    required_df = _flatten_schema_column(flows_df, "required_schema", "required")
    joined_df = join_aggregate(
        required_df, get_current_schemas(schemas_df), ["table_id"]
    )
    return joined_df.select(
        "entity", inline(diff_schemas(col("required"), col("fields")))
    )


def diff_schema_versions(schemas_df: DataFrame) -> DataFrame:
    """Return the added fields, dropped fields and type changes between consecutive valid schema versions."""
    is_hot_key = find_hot_keys(
        schemas_df, ["table_id"], row_weight=_TYPICAL_FIELD_COUNT
    )
    timeline = Timeline.split(
        _parse_valid_schemas(schemas_df), ["table_id"], ["commit_version"], is_hot_key
    )
    version_pairs_df = timeline.scan(
        before=previous_non_null(struct("commit_version", "fields"))
    ).rows()
    changes = diff_schemas(
        col("before.fields"), col("fields"), lost="dropped", gained="added"
    )
    return version_pairs_df.where(col("before").isNotNull()).select(
        "table_id",
        "commit_version",
        col("before.commit_version").alias("previous_version"),
        inline(changes),
    )


def build_footer_catalog(files_df: DataFrame) -> DataFrame:
    """Return the leaf fields declared in each readable Parquet footer, with the file's row count."""
    leaf_fields_df = (
        read_footers(files_df)
        .select("file_path", "n_rows", inline("fields"))
        .where("is_leaf")
    )
    return leaf_fields_df.select(
        "file_path",
        "field_path",
        lower("type_text").alias("field_type"),
        col("nesting").contains("a").alias("in_array"),
        "n_rows",
    )


def diff_footer_schemas(
    files_df: DataFrame, required_format: ParquetFormat
) -> DataFrame:
    """Return the fields that differ between each readable Parquet footer and the required schema."""
    return required_format.drifted(files_df).select("file_path", inline("differences"))


def summarize_drift_by_field(
    files_df: DataFrame, required_format: ParquetFormat
) -> DataFrame:
    """Summarize schema drift by field and change type, with file and row counts and first and last seen times."""
    return (
        required_format.drifted(files_df)
        .select("n_rows", "updated_at", inline(array_distinct("differences")))
        .groupBy("field_path", "change")
        .agg(
            count("*").alias("n_files"),
            F.sum("n_rows").alias("n_rows"),
            F.min("updated_at").alias("first_seen_at"),
            F.max("updated_at").alias("last_seen_at"),
        )
    )
