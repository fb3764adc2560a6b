"""Tests for license notice detection."""

import re
from functools import cache

import pytest

from tests.helpers import assert_rows_equal, read_records
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    create_df,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from weirhouse.llm import queries
from weirhouse.llm.license_templates import NOTICES
from weirhouse.llm.licenses import Banding, find_licenses, similarity_lower_bound


@cache
def trigrams(text: str | None) -> set[tuple]:
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    return set(zip(words, words[1:], words[2:]))


def get_containment_scores(
    text: str | None, templates: list[tuple[str, str]]
) -> dict[str, float]:
    text_trigrams = trigrams(text)
    scores = (
        (name, len(trigrams(notice) & text_trigrams) / len(trigrams(notice)))
        for name, notice in templates
    )
    return {name: score for name, score in scores if score >= 0.8}


def test_report_lists_best_matching_template_per_line(spark, corpus):
    def build_report_row(text: str) -> tuple:
        line_scores = (
            get_containment_scores(line, NOTICES) for line in text.split("\n")
        )
        best_matches = [
            max(scores.items(), key=lambda match: match[1])
            for scores in line_scores
            if scores
        ]
        return (
            len(best_matches),
            ",".join(sorted(dict(best_matches))),
            max(dict(best_matches).values(), default=None),
        )

    expected = [
        (row["doc_id"], *build_report_row(row["text"] or ""))
        for row in read_records(corpus, "documents")
    ]
    assert_rows_equal(queries.license_report(spark, corpus), expected)


def test_distinguishes_similar_notices_at_every_offset(spark):
    cases = [
        (
            name,
            f"{generate_text(0, offset)}\n# {notice.upper()} {generate_text(1, 3 * offset)}",
        )
        for name, notice in NOTICES
        for offset in range(5)
    ]
    actual_df = find_licenses(
        create_documents_df(spark, enumerate(text for _, text in cases))
    )
    expected = [
        (doc_id, [name], [doc_id % 5]) for doc_id, (name, _) in enumerate(cases)
    ]
    assert_rows_equal(
        actual_df.select("doc_id", "licenses.license", "licenses.first_word"), expected
    )


def test_detects_edited_notices_with_multi_row_lsh_bands(spark):
    templates = [
        (f"made-up-{seed}", generate_text(seed, 40 + 30 * seed)) for seed in range(3)
    ]
    notices = (
        apply_random_edits(templates[seed % 3][1], seed, seed % 10)
        for seed in range(150)
    )
    texts = [
        f"{generate_text(99, offset)} {notice} {generate_text(98, 9)}"
        for offset, notice in enumerate(notices)
    ]
    actual_df = find_licenses(
        create_documents_df(spark, enumerate(texts)),
        create_df(spark, templates, "license string, text string"),
    )
    doc_scores = (get_containment_scores(text, templates) for text in texts)
    expected = [
        (doc_id, list(scores), list(scores.values()))
        for doc_id, scores in enumerate(doc_scores)
    ]
    assert 50 < sum(bool(names) for _, names, _ in expected) < 120
    assert Banding.guaranteeing(similarity_lower_bound(38, 0.8), 1e-3).rows > 1
    assert_rows_equal(
        actual_df.select("doc_id", "licenses.license", "licenses.containment"), expected
    )


@pytest.mark.parametrize("n_shingles", [1, 3, 8, 100])
def test_banding_meets_target_miss_rate(n_shingles):
    similarity = similarity_lower_bound(n_shingles, 0.8)
    assert (
        Banding.guaranteeing(similarity, 1e-3).collision_probability(similarity)
        >= 1 - 1e-3
    )


def test_handles_long_texts_null_ids_duplicate_rows_and_conflicting_columns(spark):
    two_notices = f"Released under the MIT License. {generate_text(0, 30_000)} All rights reserved"
    fragmented = f"released under the {generate_text(1, 90)} under the mit {generate_text(2, 90)} the mit license"
    rows = [
        (1, two_notices),
        (1, two_notices),
        (1, "MIT"),
        (None, two_notices),
        (None, fragmented),
        (2, None),
        (3, ""),
    ]
    actual = check_and_drop_conflicting_columns(
        find_licenses(
            add_conflicting_columns(create_documents_df(spark, rows), "licenses")
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        spans = [
            (match["license"], match["first_word"], match["end_word"])
            for match in row["licenses"]
        ]
        assert spans == [
            ("MIT", 0, 5),
            ("LicenseRef-All-Rights-Reserved", 30_005, 30_008),
        ] * (row["text"] == two_notices)
