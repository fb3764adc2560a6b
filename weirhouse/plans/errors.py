"""Jobs that analyse errors raised by flows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirhouse.functions.times import timestamp_ntz_literal
from weirhouse.operators import error_reports
from weirhouse.operators.error_patterns import mine_unknown_error_patterns
from weirhouse.operators.triage import fit_triage, predict_triage
from weirhouse.plans.defaults import TRAINING_END
from weirhouse.sources.tables import read_table


def classify_read_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each reader error to the short failure reasons used in Parquet and CSV reports."""
    return error_reports.classify_reader_errors(
        read_table(spark, data_dir, "raised_errors")
    )


def parse_error_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the message and source from JSON errors, and return other errors as plain text."""
    return error_reports.parse_json_errors(read_table(spark, data_dir, "raised_errors"))


def encode_error_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each captured error and its nested cause chain to the JSON format used in the run log."""
    return error_reports.encode_cause_chains(
        read_table(spark, data_dir, "raised_errors")
    )


def error_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each error's root cause and the number of errors that share it, to help prioritize fixes."""
    return error_reports.find_root_causes(read_table(spark, data_dir, "raised_errors"))


def unknown_error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring patterns in unknown errors as candidates for new classification rules."""
    return mine_unknown_error_patterns(read_table(spark, data_dir, "raised_errors"))


def error_triage_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on labelled errors raised before ``training_end`` and predict a triage class for each later error."""
    errors_df = read_table(spark, data_dir, "raised_errors")
    is_training = col("raised_at") < timestamp_ntz_literal(training_end)
    model_df = fit_triage(
        error_reports.get_external_errors(
            errors_df.where(is_training & col("triage").isNotNull()), "triage"
        )
    )
    return predict_triage(
        model_df, error_reports.get_external_errors(errors_df.where(~is_training))
    ).drop("error_text")
