"""Tests for personal data (PII) detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, read_records
from tests.llm.corpora import (
    create_documents_df,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
    write_corpus,
)
from weirhouse.llm import queries
from weirhouse.llm.personal_data import find_personal_data, redact_personal_data
from weirhouse.llm.weak_labels import estimate_reliabilities, fit_logistic, sigmoid


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def build_reference_report(corpus: str) -> list[tuple]:
    def build_report_row(text: str) -> tuple:
        matches = {
            kind: [match for match in re.finditer(pattern, text) if is_valid(match[0])]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        }
        spans = sorted(
            ((kind, *match.span()) for kind in matches for match in matches[kind]),
            key=lambda span: span[1],
        )
        formatted_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        return (
            *map(len, matches.values()),
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )

    return [
        (row["doc_id"], *build_report_row(row["text"] or ""))
        for row in read_records(corpus, "documents")
    ]


def test_report_contains_rule_based_spans_without_false_positives(spark, corpus):
    assert_rows_equal(
        queries.personal_data_report(spark, corpus), build_reference_report(corpus)
    )


def test_rule_based_spans_match_reference_regexes_on_fuzzed_text(spark, tmp_path):
    fragments = [
        *"_@.- +(é😀\n0",
        "a@b.c",
        "25",
        "256",
        "1.2.3.004",
        "+1 555 0100",
        "4111 1111",
        "4111111111111111",
    ]
    texts = ["".join(Random(seed).choices(fragments, k=25)) for seed in range(400)]
    corpus = write_corpus(
        tmp_path, {"documents": [(*row, None, None, None) for row in enumerate(texts)]}
    )
    actual = sorted(queries.personal_data_report(spark, corpus).collect())
    expected = build_reference_report(corpus)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(
        {*ref_row[-1].split(",")} - {""} <= {*row.spans.split(",")}
        for row, ref_row in zip(actual, expected)
    )


def test_classifier_adds_only_spans_supported_by_labeling_functions(spark):
    redactions = {
        "Dear Maria Quillfeather, thanks.": "Dear [name], thanks.",
        "We met Dr Ottokar Zwirn there.": "We met Dr [name] there.",
        "Please call (212) 555-0147 today.": "Please call [telephone] today.",
        "SSN: 123-45-6789": "SSN: [ssn]",
        "Pay to GB82 WEST 1234 5698 7654 32 now": "Pay to [iban] now",
        "She was born on 1980-02-03.": "She was born on [birthdate].",
        "He lives at 12 Quince Street, upstairs.": "He lives at [address], upstairs.",
        "😀 1.2.3.4@mail.example or +44 20 7946 0000.": "😀 [email] or [phone].",
    }
    negatives = [
        "The Green Valley is wide.",
        "Released 2020-01-02.",
        "order 1234567890123456",
        "000-12-3456",
        "",
        None,
    ]
    docs_df = create_documents_df(spark, enumerate([*redactions, *negatives]))
    assert_rows_equal(
        redact_personal_data(docs_df), enumerate([*redactions.values(), *negatives])
    )


def test_handles_long_texts_null_ids_duplicate_rows_and_conflicting_columns(spark):
    expected_counts = {
        "x" * 200_000 + " a@b.c": 1,
        "7" * 200_000: 0,
        "a@b" + ".c" * 50_000: 1,
    }
    expected_counts |= {"1.2.3.4, " * 3000: 3000, None: 0}
    rows = [(None, text) for text in expected_counts] + [(1, None), (1, None)]
    actual = check_and_drop_conflicting_columns(
        find_personal_data(
            add_conflicting_columns(create_documents_df(spark, rows), "spans")
        )
    )
    assert len(actual) == len(rows) and all(
        len(row["spans"]) == expected_counts[row["text"]] for row in actual
    )


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.65])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((20_000, 4)) < accuracies, 1, -1)
        * (rng.random((20_000, 4)) < 0.7)
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(0).integers(2, size=(50, 3)).astype(float)
    weights = np.array([3, -2, 0.5])
    assert fit_logistic(
        features, sigmoid(features @ weights), np.full(50, 1e6)
    ) == pytest.approx(weights, abs=1e-3)
