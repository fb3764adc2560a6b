"""Mine recurring message patterns from errors that no existing rule matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    expr,
    max_by,
    min_by,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from weirhouse.functions.error_wording import normalise_error_message
from weirhouse.functions.errors import match_known_parquet_error
from weirhouse.operators.error_reports import get_external_errors
from weirhouse.operators.groups import with_group_totals
from weirhouse.sources.workspace import checkpoint

WILDCARD_TOKEN = "<*>"

# A word is treated as a variable if at least this many normalised messages, of at least this length, differ only there.
_MIN_VARIANTS = 3
_MIN_WORDS = 4


def mine_unknown_error_patterns(errors: DataFrame) -> DataFrame:
    """Group the errors that a validation report would classify as unknown, returning one row per ``pattern``.

    Errors are first aggregated by normalised message, which leaves few rows. Messages that differ in a single word,
    such as a column name, are then merged. ``example_text`` comes from the error with the lowest id in the group.
    """
    unknown_errors = get_external_errors(errors, "raised_at").where(
        match_known_parquet_error(col("error_text")).isNull()
    )
    messages, _ = checkpoint(
        unknown_errors.groupBy(
            normalise_error_message(col("error_text")).alias("wording")
        ).agg(
            count("*").alias("n_errors"),
            F.min("raised_at").alias("first_raised_at"),
            F.max("raised_at").alias("last_raised_at"),
            F.min("error_id").alias("example_id"),
            min_by("error_text", "error_id").alias("example_text"),
        )
    )
    pattern_tokens = transform(
        split("wording", " "),
        lambda word, i: when(i == col("place"), WILDCARD_TOKEN).otherwise(word),
    )
    return (
        messages.join(_find_variable_positions(messages), "example_id", "left")
        .groupBy(array_join(pattern_tokens, " ").alias("pattern"))
        .agg(
            F.sum("n_errors").alias("n_errors"),
            count("*").alias("n_wordings"),
            F.min("first_raised_at").alias("first_raised_at"),
            F.max("last_raised_at").alias("last_raised_at"),
            F.min("example_id").alias("example_error_id"),
            min_by("example_text", "example_id").alias("example_text"),
        )
    )


def _find_variable_positions(messages: DataFrame) -> DataFrame:
    """Return the word position (``place``) with the most variants for each message that has a variable word.

    To avoid pairwise comparison, each message gets one key per position, a hash of its other words. Keys are counted.
    """
    hashes = transform(split("wording", " "), lambda word, i: xxhash64(word, i))
    position_keys = (
        messages.select("example_id", hashes.alias("hashes"))
        .where(size("hashes") >= _MIN_WORDS)
        .withColumn(
            "of_all", expr("aggregate(hashes, 0L, (so_far, one) -> so_far ^ one)")
        )
        .select("example_id", "of_all", posexplode("hashes").alias("place", "own"))
        .select("example_id", "place", expr("of_all ^ own").alias("of_others"))
    )
    variable_positions = with_group_totals(
        position_keys,
        ["place", "of_others"],
        {"n_variants": count("*")},
        spread_by=["example_id"],
        having=col("n_variants") >= _MIN_VARIANTS,
    )
    return variable_positions.groupBy("example_id").agg(
        max_by("place", struct("n_variants", "place")).alias("place")
    )
