"""Tests for data mixing: per-source targets, curriculum schedules and training order."""

from collections import Counter

import pytest

from tests.helpers import read_records
from tests.llm.corpora import (
    create_df,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from weirhouse.llm import queries
from weirhouse.llm.mixing import plan_curriculum, build_training_order

SCHEDULE_SCHEMA = "source string, weights array<double>"


def compute_expected_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sizes.total() - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_sampled_sizes_are_within_half_a_document_of_source_targets(spark, corpus):
    docs = {row["doc_id"]: row for row in read_records(corpus, "documents")}
    doc_sizes = {
        doc_id: len((row["text"] or "").encode().split())
        for doc_id, row in docs.items()
    }
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled = Counter()
    for doc_id, row in docs.items():
        source_sizes[row["source"]] += doc_sizes[doc_id]
        max_doc_sizes[row["source"]] = max(
            max_doc_sizes[row["source"]], doc_sizes[doc_id]
        )
    targets = compute_expected_targets(source_sizes)

    mix = queries.curriculum_mix(spark, corpus).collect()
    assert sorted(row.doc_id for row in mix) == sorted(docs)
    for row in mix:
        assert (row.size, row.source_size) == (
            doc_sizes[row.doc_id],
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled[row.source] += row.taken
    assert all(
        abs(sampled[source] - target) <= max_doc_sizes[source] / 2 + 1e-6
        for source, target in targets.items()
    )


def test_training_order_follows_schedules_regardless_of_partitioning(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "1 AS size"
    )
    schedules_df = create_df(
        spark,
        [("0", [0.0, 2.0]), ("1", [1.0]), ("2", [4.0, 0.0, 0.0])],
        SCHEDULE_SCHEMA,
    )
    cdf_by_source = {
        "0": lambda t: t * t,
        "1": lambda t: t,
        "2": lambda t: 1 - max(0, 1 - 2 * t) ** 2,
    }

    order = build_training_order(plan_curriculum(docs_df, schedules_df)).collect()
    assert len(order) == 3000 and [row.position for row in order] == sorted(
        row.position for row in order
    )
    seen = Counter()
    for row in order:
        assert 1000 * cdf_by_source[row.source](row.position) == pytest.approx(
            seen[row.source] + 0.5
        )
        seen[row.source] += 1
    assert (
        build_training_order(
            plan_curriculum(docs_df.repartition(5), schedules_df)
        ).collect()
        == order
    )


def test_handles_nulls_duplicate_rows_missing_schedules_and_conflicting_columns(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, None, 1),
        (2, "a", None),
        (3, "a", 0),
        (4, "unscheduled", 22),
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, source string, size bigint"),
        "target",
        "weights",
    )
    schedules_df = create_df(
        spark, [("a", [1.0]), (None, [9.0, 9.0]), ("absent", [5.0])], SCHEDULE_SCHEMA
    )
    plan = check_and_drop_conflicting_columns(plan_curriculum(docs_df, schedules_df))
    actual = Counter(
        (row["doc_id"], row["target"], len(row["positions"])) for row in plan
    )
    assert actual == {
        (1, 40, 2): 2,
        (None, 3, 3): 1,
        (2, 40, 0): 1,
        (3, 40, 0): 1,
        (4, 0, 0): 1,
    }
