"""Reports on raised errors. Each error may reference its cause, and the input may contain duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    format_string,
    lit,
    repeat,
    struct,
    when,
)

from weirhouse.functions.errors import classify_csv_error, classify_parquet_error
from weirhouse.functions.json_text import to_json_literal, extract_string_fields
from weirhouse.operators.chains import fold_chains, find_nodes_reaching_cycles
from weirhouse.operators.groups import join_aggregate
from weirhouse.sources.workspace import store

# Placeholder for a missing source or cause in an encoded error.
_ABSENT = "None"


def _text_or_empty() -> Column:
    return coalesce("error_text", lit(""))


def get_external_errors(errors: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct errors not raised by the runner itself, with ``columns`` and a non-null ``error_text``."""
    return (
        errors.where("NOT is_captured")
        .select("error_id", _text_or_empty().alias("error_text"), *columns)
        .distinct()
    )


def classify_reader_errors(errors: DataFrame) -> DataFrame:
    """Return the failure reasons that the Parquet and CSV validation reports would give for each reader error."""
    text = col("error_text")
    return get_external_errors(errors).select(
        "error_id",
        classify_parquet_error(text).alias("parquet_message"),
        classify_csv_error(text).alias("csv_message"),
    )


def parse_json_errors(errors: DataFrame) -> DataFrame:
    """Parse ``message``, ``source`` and ``error`` from JSON objects; any other error text is returned as ``error``."""
    json_fields = extract_string_fields(col("error_text"), "message", "source", "error")
    parsed_df = (
        errors.select("error_id", "error_text")
        .distinct()
        .withColumn("members", json_fields)
    )
    is_json = col("members").isNotNull()
    return parsed_df.select(
        "error_id",
        is_json.alias("is_json"),
        "members.message",
        "members.source",
        when(is_json, col("members.error")).otherwise(col("error_text")).alias("error"),
    )


def find_root_causes(errors: DataFrame) -> DataFrame:
    """Trace each error to its root cause and count the errors per root. Chains that reach a cycle yield nulls."""

    def merge_paths(left: Column, right: Column) -> Column:
        return struct(
            right["root_id"].alias("root_id"),
            (left["depth"] + 1 + right["depth"]).alias("depth"),
        )

    links = errors.select(
        col("error_id").alias("node"), col("cause_id").alias("next")
    ).distinct()
    initial_value = struct(col("node").alias("root_id"), lit(0).alias("depth"))
    traced_df = fold_chains(
        links.withColumn("value", initial_value), merge_paths
    ).select(col("node").alias("error_id"), "value.*")

    roots = errors.select(
        col("error_id").alias("root_id"),
        col("error_text").alias("root_text"),
        col("cause_id").isNotNull().alias("cause_lost"),
    )
    root_stats = (
        traced_df.groupBy("root_id")
        .agg(count("*").alias("n_in_tree"))
        .join(roots.distinct(), "root_id")
    )
    return join_aggregate(traced_df, root_stats, ["root_id"], "left").select(
        "error_id", "root_id", "root_text", "depth", "cause_lost", "n_in_tree"
    )


def encode_cause_chains(errors: DataFrame) -> DataFrame:
    """Encode each captured error as JSON with its causes nested inside. Chains that reach a cycle yield null.

    The nested JSON consists of each object's opening prefix, then the innermost value, then the closing braces.
    Concatenating prefixes is associative, so the chains can be folded in parallel. Cycle detection runs first on the
    ids alone, because the text of errors that reach a cycle would grow with every pass.
    """

    def build_fragment(prefixes: Column, innermost: Column, n_levels: Column) -> Column:
        return struct(
            prefixes.alias("openings"),
            innermost.alias("innermost"),
            n_levels.alias("n_levels"),
        )

    def nest_fragments(outer: Column, inner: Column) -> Column:
        return build_fragment(
            concat(outer["openings"], inner["openings"]),
            inner["innermost"],
            outer["n_levels"] + inner["n_levels"],
        )

    is_captured = col("is_captured")
    source = col("error_source")
    text = _text_or_empty()
    text_with_source = concat(
        lit("Error at '"), coalesce(source, lit(_ABSENT)), lit("': "), text
    )
    message = when(source.isNull() & col("cause_id").isNull(), text).otherwise(
        text_with_source
    )
    json_prefix = format_string(
        '{"message": %s, "source": %s, "original_error": ',
        to_json_literal(message),
        to_json_literal(source),
    )
    object_fragment = build_fragment(json_prefix, lit(f'"{_ABSENT}"'), lit(1))
    text_fragment = build_fragment(lit(""), to_json_literal(text), lit(0))
    links, _ = store(
        errors.select(
            "error_id", "cause_id", "is_captured", "error_source", "error_text"
        )
        .distinct()
        .select(
            col("error_id").alias("node"),
            when(is_captured, col("cause_id")).alias("next"),
            when(is_captured, object_fragment).otherwise(text_fragment).alias("value"),
        )
    )
    nodes_reaching_cycles = find_nodes_reaching_cycles(links)
    error_json = concat("openings", "innermost", repeat(lit("}"), col("n_levels")))
    return (
        fold_chains(
            links.join(nodes_reaching_cycles, "node", "left_anti"), nest_fragments
        )
        .unionByName(nodes_reaching_cycles, allowMissingColumns=True)
        .select(col("node").alias("error_id"), "value.*")
        .where(~col("n_levels").eqNullSafe(0))
        .select("error_id", error_json.alias("error_json"), "n_levels")
    )
