"""Error messages used in reports and run log entries, and column expressions to parse and classify them."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from weirhouse.functions.json_text import replace_lone_surrogates, parse_json_object

# Keys and default value for the run log's errors map. Older entries store the validation report under the legacy key.
DATA_ERROR_KEY = "DataProcessing"
LEGACY_DATA_ERROR_KEY = "dataProcessing"
EXECUTION_ERROR_KEY = "PipelineExecution"
NO_ERRORS = "No errors"

# Failure message logged for each pipeline stage.
STAGE_MESSAGES = {
    "extract": "Error during extract stage",
    "transform": "Error during transform stage",
    "load": "Error during load stage",
    "stream": "Error while starting the data write",
}

# Rejection reasons used in validation reports.
NOT_CSV = "They are not CSV files"
NOT_PARQUET = "They are not Parquet files"
UNREADABLE = "Error while reading file"
SCHEMA_MISMATCH = "Schema does not match"
COLUMNS_MISMATCH = "schema does not match in the columns: "
UNKNOWN_ERROR = "Unknown error"

# Prefixes for configuration errors; the invalid value is appended.
NO_STRATEGY = "No strategy found for entity: "
INVALID_SOURCE = "Invalid source path: "

# Reader error substrings mapped to rejection reasons; the first match takes precedence.
PARQUET_ERROR_REASONS = {
    "is not a parquet file": NOT_PARQUET,
    "unable to infer schema for parquet. it must be specified manually.": UNREADABLE,
}
CSV_ERROR_REASONS = {"cannot be cast to": SCHEMA_MISMATCH}


def _first_matching_reason(text: Column, reasons: dict[str, str]) -> Column:
    return coalesce(
        *(
            when(text.contains(substring), reason)
            for substring, reason in reasons.items()
        )
    )


def match_known_parquet_error(error_text: Column) -> Column:
    """Return the rejection reason for a Parquet reader error (case-insensitive), or null if it is unknown."""
    return _first_matching_reason(lower(error_text), PARQUET_ERROR_REASONS)


def classify_parquet_error(error_text: Column) -> Column:
    """Return the rejection reason for a Parquet reader error; unknown errors include the full lowercased message."""
    fallback_reason = concat_ws("", lit(f"{UNKNOWN_ERROR}: "), lower(error_text))
    return coalesce(match_known_parquet_error(error_text), fallback_reason)


def classify_csv_error(error_text: Column) -> Column:
    """Return the rejection reason for a CSV reader error."""
    return coalesce(
        _first_matching_reason(error_text, CSV_ERROR_REASONS), lit(UNREADABLE)
    )


def _is_error(text: Column) -> Column:
    return text.isNotNull() & (text != NO_ERRORS)


def execution_error(errors: Column) -> Column:
    """Return a run log entry's execution error, or ``No errors``."""
    return coalesce(errors[EXECUTION_ERROR_KEY], lit(NO_ERRORS))


def data_error(errors: Column) -> Column:
    """Return a run log entry's validation report, or ``No errors``."""
    return coalesce(
        errors[LEGACY_DATA_ERROR_KEY], errors[DATA_ERROR_KEY], lit(NO_ERRORS)
    )


def has_failed(errors: Column) -> Column:
    """Return whether a run log entry has an execution error; never null."""
    return _is_error(errors[EXECUTION_ERROR_KEY])


def latest_run_failed() -> Column:
    """Return an aggregate expression that is true if the most recently finished run failed."""
    return F.max(
        struct("finished_at", "run_id", has_failed(col("errors")).alias("failed"))
    )["failed"]


def run_status(errors: Column) -> Column:
    """Return ``ok`` or ``failed`` for a run log entry."""
    return when(has_failed(errors), "failed").otherwise("ok")


def has_validation_errors(errors: Column) -> Column:
    """Return whether a run log entry has a validation report under the current or legacy key; never null."""
    return _is_error(errors[LEGACY_DATA_ERROR_KEY]) | _is_error(errors[DATA_ERROR_KEY])


def failed_stage(message: Column) -> Column:
    """Return the pipeline stage identified by the error message's suffix, or null."""
    return coalesce(
        *(
            when(message.endswith(suffix), stage)
            for stage, suffix in STAGE_MESSAGES.items()
        )
    )


def extract_stage_message(message: Column) -> Column:
    """Return the ``STAGE_MESSAGES`` value that the error message ends with, or null."""
    return coalesce(
        *(when(message.endswith(suffix), suffix) for suffix in STAGE_MESSAGES.values())
    )


_UNWRAPPED_FAILURE_TYPE = pa.struct(
    [("message", pa.string()), ("n_levels", pa.int32()), ("root_error", pa.string())]
)


def _first_string(error: dict, *keys: str) -> str | None:
    return next(
        (
            replace_lone_surrogates(error[key])
            for key in keys
            if isinstance(error.get(key), str)
        ),
        None,
    )


def _unwrap(error_text: str | None) -> tuple[str | None, int, str | None]:
    outermost = parse_json_object(error_text)
    if outermost is None:
        return None, 0, error_text
    innermost, n_levels = outermost, 1
    while isinstance(innermost.get("original_error"), dict):
        innermost = innermost["original_error"]
        n_levels = n_levels + 1
    return (
        _first_string(outermost, "message"),
        n_levels,
        _first_string(innermost, "original_error", "error"),
    )


def unwrap_failure(error_text: Column) -> Column:
    """Parse a nested JSON error chain into ``struct(message, n_levels, root_error)``.

    ``message`` is the top-level message and ``root_error`` is the root cause. Text that is not a JSON object is
    returned as ``root_error`` at level 0. Uses a Python UDF because ``from_json`` would reparse the rest at each level.
    """

    def unwrap_batch(error_texts: pa.Array) -> pa.Array:
        return pa.array(
            [_unwrap(text) for text in error_texts.to_pylist()], _UNWRAPPED_FAILURE_TYPE
        )

    return arrow_udf(unwrap_batch, from_arrow_type(_UNWRAPPED_FAILURE_TYPE))(error_text)
