"""Tests for exact deduplication."""

from pyspark.sql.functions import length

from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    create_documents_df,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from weirhouse.llm import queries, queries_sql
from weirhouse.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates

ROWS = [
    (3, "a"),
    (3, "a"),
    (5, "a"),
    (None, "a"),
    (3, "b"),
    (None, "c"),
    (8, None),
    (7, ""),
    (9, "A"),
]


def test_duplicate_groups_match_sql(spark, corpus):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, corpus),
        queries_sql.EXACT_DUPLICATE_GROUPS,
        corpus,
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    marked_rows = check_and_drop_conflicting_columns(
        mark_exact_duplicates(
            add_conflicting_columns(create_documents_df(spark, ROWS), "kept")
        )
    )
    actual = [
        tuple(row[name] for name in ("doc_id", "text", "keep_id", "group_size", "kept"))
        for row in marked_rows
    ]
    expected_annotations = [
        (3, 4, True),
        (3, 4, True),
        (3, 4, False),
        (3, 4, False),
        (3, 1, True),
        (None, 1, True),
    ]
    expected_annotations += [(7, 2, False), (7, 2, True), (9, 1, True)]
    assert sorted(actual, key=repr) == sorted(
        (row + annotation for row, annotation in zip(ROWS, expected_annotations)),
        key=repr,
    )


def test_keeps_one_row_per_group_even_for_identical_rows(spark):
    deduplicated_rows = check_and_drop_conflicting_columns(
        drop_exact_duplicates(add_conflicting_columns(create_documents_df(spark, ROWS)))
    )
    assert sorted((row["text"], row["doc_id"]) for row in deduplicated_rows) == [
        ("", 7),
        ("A", 9),
        ("a", 3),
        ("b", 3),
        ("c", None),
    ]


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = create_documents_df(spark, enumerate(["ab", "cd", "ab", "ef", "cd"]))
    marked_df = mark_exact_duplicates(docs, digest=length).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_rows_equal(
        marked_df, [(0, 0, 2), (1, 1, 2), (2, 0, 2), (3, 3, 1), (4, 1, 2)]
    )
    assert_rows_equal(
        drop_exact_duplicates(docs, digest=length), [(0, "ab"), (1, "cd"), (3, "ef")]
    )
