"""Detect personally identifiable information (PII) using weak supervision.

Regexes generate candidate spans, and labeling functions vote on each based on format, gazetteers and context. Spark
counts each combination of votes and features across the corpus. From this bounded-size histogram,
expectation-maximisation estimates each labeler's reliability, and a logistic classifier is trained on the resulting
soft labels. Span detection is then a single column expression and needs no shuffle.
"""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    explode,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from weirhouse.functions.binding import let, with_column_evaluated_once
from weirhouse.llm.personal_kinds import (
    IMPERSONAL_CUES,
    PII_TYPES,
    PiiType,
    build_word_pattern,
)
from weirhouse.llm.spans import find_matches, mask_spans
from weirhouse.llm.text import text_or_empty
from weirhouse.llm.weak_labels import estimate_reliabilities, fit_logistic, posterior

LABELERS = ("form", "gazetteer", "cue", "impersonal_cue", "boundary")
SPAN_FEATURES = ("after_label", "ends_phrase", "long")
# Classifier input features. Each candidate stores the indices of its active features.
FEATURES = (
    *(f"{labeler} for" for labeler in LABELERS),
    *(f"{labeler} against" for labeler in LABELERS),
    *SPAN_FEATURES,
    *(pii_type.name for pii_type in PII_TYPES),
    "unsupported",
)


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and classifier feature weights."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def probability(self, features: Column) -> Column:
        """Return the probability that a candidate with the given feature indices is PII."""
        weights = lit([self.weights[name] for name in FEATURES])
        return 1 / (
            1
            + exp(
                -aggregate(features, lit(0.0), lambda acc, index: acc + weights[index])
            )
        )


def fit_span_model(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Fit the model on all candidate spans. Candidates with no positive vote are treated as negative examples."""
    candidates = docs.select(
        explode(_find_candidates(text_or_empty(text_col))["features"]).alias("features")
    )
    histogram = sorted(candidates.groupBy("features").count().collect())
    counts = np.array([count for _, count in histogram], float)
    features = np.zeros((len(histogram), len(FEATURES)))
    for row, (active_indices, _) in zip(features, histogram):
        row[active_indices] = 1

    positive_votes = features[:, : len(LABELERS)]
    negative_votes = features[:, len(LABELERS) : 2 * len(LABELERS)]
    reliabilities = estimate_reliabilities(positive_votes - negative_votes, counts)
    labels = posterior(
        positive_votes - negative_votes, reliabilities
    ) * positive_votes.any(axis=1)
    weights = fit_logistic(features, labels, counts)
    return SpanModel(
        dict(zip(LABELERS, reliabilities.tolist())),
        dict(zip(FEATURES, weights.tolist())),
    )


def detect_pii_spans(text: Column, model: SpanModel, threshold: float = 0.55) -> Column:
    """Return ``(kind, start, end, probability, certain)`` structs, sorted by start and then by ``PII_TYPES`` order.

    Well-formed email addresses, IP addresses, card numbers and international phone numbers are marked ``certain`` and
    always included. Other candidates are included if their probability exceeds ``threshold``. Spans of different types
    may overlap.
    """

    def score_candidate(candidate: Column) -> Column:
        probability = model.probability(candidate["features"]).alias("probability")
        span_fields = (candidate[name].alias(name) for name in ("kind", "start", "end"))
        return struct(*span_fields, probability, candidate["certain"].alias("certain"))

    scored_spans = transform(sort_array(_find_candidates(text)), score_candidate)
    return F.filter(
        scored_spans, lambda span: span["certain"] | (span["probability"] > threshold)
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, text_col: str = "text"
) -> DataFrame:
    """Add a ``spans`` column using ``detect_pii_spans``. If no model is given, fit one on ``docs`` first.

    Null or empty texts have no spans, and texts are scanned in full regardless of length. Only the text column is read,
    so null ids and duplicate rows need no special handling. Empty input returns no rows; an existing ``spans`` column
    is overwritten.
    """
    return with_column_evaluated_once(
        docs,
        "spans",
        detect_pii_spans(
            text_or_empty(text_col), model or fit_span_model(docs, text_col)
        ),
    )


def redact_personal_data(
    docs: DataFrame, model: SpanModel | None = None, text_col: str = "text"
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with ``[kind]``. Null texts remain null."""
    spans = detect_pii_spans(
        text_or_empty(text_col), model or fit_span_model(docs, text_col)
    )
    return docs.withColumn(
        text_col,
        let(spans, lambda detected_spans: mask_spans(col(text_col), detected_spans)),
    )


def _find_candidates(text: Column) -> Column:
    def find_by_type(pii_type: PiiType) -> Column:
        return transform(
            find_matches(text, pii_type.pattern),
            lambda match: _build_candidate(match, pii_type),
        )

    types_by_prefilter = groupby(PII_TYPES, key=lambda pii_type: pii_type.needs)
    candidate_arrays = [
        when(text.rlike(prefilter), concat(*map(find_by_type, pii_types)))
        for prefilter, pii_types in types_by_prefilter
    ]
    return concat(*(coalesce(candidates, array()) for candidates in candidate_arrays))


def _build_candidate(match: Column, pii_type: PiiType) -> Column:
    """Build a candidate struct that sorts by start offset and then by PII type."""
    span_features = {
        "after_label": match["before"].rlike(r"[:=] *\z"),
        "ends_phrase": match["after"].rlike(r"^(?:[.,;\n]|\z)"),
        "long": length(match["value"]) >= 10,
    }

    def build_struct(votes: Column) -> Column:
        positive_votes = [votes[labeler].eqNullSafe(True) for labeler in LABELERS]
        feature_conditions = {
            **{f"{labeler} for": votes[labeler] for labeler in LABELERS},
            **{f"{labeler} against": ~votes[labeler] for labeler in LABELERS},
            **span_features,
            pii_type.name: lit(True),
            "unsupported": ~greatest(*positive_votes),
        }
        features = array(
            *(
                when(condition, FEATURES.index(name))
                for name, condition in feature_conditions.items()
            )
        )
        return struct(
            match["start"].alias("start"),
            lit(PII_TYPES.index(pii_type)).alias("order"),
            match["end"].alias("end"),
            lit(pii_type.name).alias("kind"),
            (votes["form"].eqNullSafe(True) & lit(pii_type.certain)).alias("certain"),
            F.filter(features, lambda index: index.isNotNull()).alias("features"),
        )

    return let(_get_labeler_votes(match, pii_type), build_struct)


def _get_labeler_votes(match: Column, pii_type: PiiType) -> Column:
    """Return each labeler's vote: true for PII, false for non-PII, null to abstain."""
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def contains_any(words: str) -> Column:
        return value.rlike(build_word_pattern(words)) if words else lit(False)

    def is_preceded_by(words: str) -> Column:
        return before.rlike(
            rf"{build_word_pattern(words)}(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*\z"
        )

    return struct(
        (
            pii_type.well_formed(value)
            if pii_type.well_formed
            else lit(None).cast("boolean")
        ).alias("form"),
        when(contains_any(pii_type.excluded), False)
        .when(contains_any(pii_type.listed), True)
        .alias("gazetteer"),
        when(is_preceded_by(pii_type.cues), True).alias("cue"),
        when(is_preceded_by(IMPERSONAL_CUES), False).alias("impersonal_cue"),
        when(before.rlike(r"[\p{L}0-9]\z") | after.rlike(r"^[\p{L}0-9]"), False).alias(
            "boundary"
        ),
    )
