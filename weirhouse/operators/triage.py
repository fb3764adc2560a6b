"""Naive Bayes classifier for error triage, trained on errors labelled by operators.

The model is a table with one row per term and class, so it scales to any number of either. Training is count-based,
so it tolerates some label noise and produces the same model regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode_outer,
    lit,
    log,
    log1p,
    min_by,
    sha2,
    size,
    split,
    struct,
    when,
    zip_with,
)

from weirhouse.functions.binding import let
from weirhouse.functions.error_wording import normalise_error_message
from weirhouse.operators.groups import join_aggregate
from weirhouse.sources.workspace import store

# Additive smoothing: the assumed vocabulary size, and the pseudocount added to each term in each class.
_ASSUMED_VOCABULARY_SIZE = 2**15
_SMOOTHING = 0.02
# Added to every error's terms. Its model rows hold the class-level parameters (prior and normalisation).
_BIAS_TERM = "*"
# Decimal sums are order-independent, which keeps reruns deterministic.
_EXACT_DECIMAL_TYPE = "decimal(24,12)"


def _extract_terms(message: Column) -> Column:
    """Return the distinct unigrams and bigrams of a normalised message, plus ``_BIAS_TERM``."""

    def build_terms(tokens: Column) -> Column:
        bigrams = zip_with(
            tokens, F.slice(tokens, 2, size(tokens)), lambda x, y: concat_ws(" ", x, y)
        )
        return array_distinct(concat(tokens, bigrams, lit([_BIAS_TERM])))

    return let(split(message, r"(?U)[^\w<>]++"), build_terms)


def fit_triage(training_df: DataFrame) -> DataFrame:
    """Train a model that predicts ``triage`` from ``error_text``. Both columns must be non-null.

    An error's score for a class is the sum of ``weight`` over their shared terms, plus ``per_term`` times the
    error's term count.
    """
    terms_df = training_df.select(
        "triage",
        _extract_terms(normalise_error_message(col("error_text"))).alias("terms"),
    )
    exploded_df = terms_df.withColumn("n_terms", size("terms")).withColumn(
        "term", explode_outer("terms")
    )
    n_errors = count("*")
    is_bias_term = col("term") == _BIAS_TERM
    weight = when(is_bias_term, log(n_errors)).otherwise(log1p(n_errors / _SMOOTHING))
    per_term = when(
        is_bias_term, -log(F.sum("n_terms") / _SMOOTHING + _ASSUMED_VOCABULARY_SIZE)
    ).otherwise(0.0)
    return store(
        exploded_df.groupBy("term", "triage").agg(
            weight.alias("weight"), per_term.alias("per_term")
        )
    )[0]


def predict_triage(model_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add the most probable class as ``predicted_triage`` and its probability as ``confidence``.

    Both are null if the model has no classes. Each distinct normalised message is scored only once.
    """
    normalised_df = df.withColumn("wording", normalise_error_message(col("error_text")))
    normalised_df, _ = store(normalised_df.withColumn("digest", sha2("wording", 256)))
    terms_df = (
        normalised_df.select("digest", "wording")
        .distinct()
        .withColumn("terms", _extract_terms(col("wording")))
    )
    exploded_df = terms_df.withColumn("n_terms", size("terms") - 1).withColumn(
        "term", explode_outer("terms")
    )
    score = F.sum(
        (col("weight") + col("n_terms") * col("per_term")).cast(_EXACT_DECIMAL_TYPE)
    )
    scores_df = (
        exploded_df.join(model_df, "term")
        .groupBy("digest", "triage")
        .agg(score.alias("score"))
    )

    odds = exp(col("score") - F.max("score").over(Window.partitionBy("digest"))).cast(
        _EXACT_DECIMAL_TYPE
    )
    predicted_class = min_by("triage", struct(-col("score"), "triage")).alias(
        "predicted_triage"
    )
    confidence = (1 / F.sum("odds").cast("double")).alias("confidence")
    predictions_df = (
        scores_df.withColumn("odds", odds)
        .groupBy("digest")
        .agg(predicted_class, confidence)
    )
    return join_aggregate(normalised_df, predictions_df, ["digest"], "left").select(
        *df.columns, "predicted_triage", "confidence"
    )
