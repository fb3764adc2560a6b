"""Detect secrets: literals assigned to sensitive identifiers, and tokens that match known secret patterns.

Only texts that may contain an assignment are passed to the lexer. Scoring and pattern matching are column
expressions, and no shuffle is required.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from weirhouse.functions.binding import with_column_evaluated_once
from weirhouse.llm.assignments import ASSIGNMENT_MARKERS, find_sensitive_literals
from weirhouse.llm.spans import find_matches, mask_spans
from weirhouse.llm.tables import get_temp_column_names
from weirhouse.llm.text import text_or_empty

# Patterns that are always reported: a long value assigned to a sensitive name, a cloud access key, a long hex string.
SECRET_PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]++""",
    "access": "AKIA[A-Z0-9]{14,}+",
    "hex": "[0123456789abcdef]{16,}+",
}
_LONG_VALUE_PATTERN = r"""^[^:=]++. *+["']?+.{12}"""
LITERAL_KIND = "literal"

# The backreference is case-sensitive because case-insensitive backreferences fail on emoji in Java 17.
_PLACEHOLDER_PATTERN = r"(?i:change.?me|dummy|example|placeholder|redacted|your[_ -]|x{4})|\*{3}|\.{3}|^[<%]|\{\{|^(.)\1*+$"
_NAME_OR_PROSE_PATTERN = r"^(?:[A-Za-z]++[_. -]++)++[A-Za-z]*+$"
_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")
_FULL_SCORE_LENGTH = 12
_LITERALS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "value": pa.string(),
            "target": pa.string(),
            "sensitivity": pa.float64(),
            "length": pa.int32(),
        }
    )
)


def find_secrets(
    docs: DataFrame, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add ``spans``, an array of ``(start, end, kind, target, score, certain)`` sorted by start, then kind precedence.

    Matches of ``SECRET_PATTERNS`` are ``certain``. A ``literal`` span is included if it scores at least ``min_score``.
    Its score is the sensitivity of the assignment ``target``, reduced for short, low-complexity or placeholder values.

    Null or empty text has no spans, and long text is never truncated. No other column is read, so null ids and
    duplicate rows need no special handling. Empty input returns no rows; an existing ``spans`` column is replaced.
    """
    return _with_spans(docs, "spans", min_score, text_col)


def redact_secrets(
    docs: DataFrame, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Replace each span detected by ``find_secrets`` with ``[kind]``. Null text stays null."""
    (spans_col,) = get_temp_column_names(docs, 1)
    scanned_df = _with_spans(docs, spans_col, min_score, text_col)
    return scanned_df.withColumn(
        text_col, mask_spans(col(text_col), col(spans_col))
    ).drop(spans_col)


def _with_spans(
    docs: DataFrame, name: str, min_score: float, text_col: str
) -> DataFrame:
    @arrow_udf(from_arrow_type(_LITERALS_TYPE))
    def extract_literals(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_sensitive_literals(text.as_py()) for text in texts], _LITERALS_TYPE
        )

    text = make_valid_utf8(text_or_empty(text_col))
    assignment_text = when(
        greatest(*map(text.contains, ASSIGNMENT_MARKERS)), text
    ).otherwise("")

    def find_pattern_spans(kind: str) -> Column:
        matches = find_matches(
            assignment_text if kind == "assign" else text, SECRET_PATTERNS[kind]
        )
        if kind == "assign":
            matches = F.filter(
                matches, lambda match: match["value"].rlike(_LONG_VALUE_PATTERN)
            )
        return transform(
            matches,
            lambda match: _build_span(match, kind, lit(None).cast("string"), lit(1.0)),
        )

    literal_spans = transform(
        name,
        lambda literal: _build_span(
            literal, LITERAL_KIND, literal["target"], _score_literal(literal)
        ),
    )
    spans = sort_array(
        concat(
            *map(find_pattern_spans, SECRET_PATTERNS),
            F.filter(literal_spans, lambda span: span["score"] >= min_score)
        )
    )
    literals_df = docs.withColumn(name, extract_literals(assignment_text))
    return with_column_evaluated_once(
        literals_df, name, transform(spans, lambda span: span.dropFields("order"))
    )


def _build_span(offsets: Column, kind: str, target: Column, score: Column) -> Column:
    return struct(
        offsets["start"].alias("start"),
        lit([*SECRET_PATTERNS, LITERAL_KIND].index(kind)).alias("order"),
        offsets["end"].alias("end"),
        lit(kind).alias("kind"),
        target.alias("target"),
        score.alias("score"),
        lit(kind != LITERAL_KIND).alias("certain"),
    )


def _score_literal(literal: Column) -> Column:
    value = literal["value"]
    n_classes = sum(value.rlike(pattern).cast("int") for pattern in _CHARACTER_CLASSES)
    complexity = (
        when(value.rlike(_PLACEHOLDER_PATTERN), 0.0)
        .when(value.rlike(_NAME_OR_PROSE_PATTERN), 0.4)
        .when(n_classes == 1, 0.7)
    )
    return (
        literal["sensitivity"]
        * complexity.otherwise(1.0)
        * least(literal["length"] / _FULL_SCORE_LENGTH, lit(1.0))
    )
