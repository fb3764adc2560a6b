"""Tests for detecting and removing benchmark contamination."""

from pyspark.sql.functions import size

from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    create_documents_df,
    create_df,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from weirhouse.llm import decontamination, queries, queries_sql
from weirhouse.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    mark_contamination,
    remove_benchmark_passages,
)

CONTAMINATED_TEXT = "- Intro: The QUICK, brown fox; jumps! Then   more."
ROWS = [
    (1, CONTAMINATED_TEXT),
    (1, CONTAMINATED_TEXT),
    (1, "the quick red fox"),
    (None, "a lazy dog"),
    (None, "a dog"),
    (2, None),
    (3, ""),
]


def make_benchmark(spark, **options):
    items_df = create_df(
        spark,
        [(1, "the quick brown fox jumps"), (2, "Lazy dog.")],
        "item_id bigint, text string",
    )
    return Benchmark(items_df, window=3, **options)


def test_contamination_report_matches_sql(spark, corpus):
    assert_matches_sql(
        queries.contamination_report(spark, corpus), queries_sql.CONTAMINATION, corpus
    )


def test_marks_rows_independently_across_multiple_scans(spark):
    docs = add_conflicting_columns(create_documents_df(spark, ROWS), "n_words")
    marked_rows = check_and_drop_conflicting_columns(
        mark_contamination(docs, make_benchmark(spark, hashes_per_scan=2))
    )
    expected_hits = {
        CONTAMINATED_TEXT: (8, [1, 2, 3, 4, 5], [1]),
        "a lazy dog": (3, [1, 2], [2]),
    }
    assert len(marked_rows) == len(ROWS)
    for row in marked_rows:
        expected_if_clean = (len((row["text"] or "").split()), [], [])
        assert (row["n_words"], row["hit_words"], row["item_ids"]) == expected_hits.get(
            row["text"], expected_if_clean
        )
        assert row["contaminated"] == (row["text"] in expected_hits)


def test_drops_documents_that_reach_contamination_threshold(spark):
    filtered_df = drop_contaminated(
        create_documents_df(spark, ROWS), make_benchmark(spark, percent=65)
    )
    assert_rows_equal(filtered_df, [row for row in ROWS if row[1] != "a lazy dog"])


def test_removes_benchmark_passages_and_preserves_remaining_text(spark):
    expected_texts = {CONTAMINATED_TEXT: "- Intro: Then   more.", "a lazy dog": "a "}
    cleaned_df = remove_benchmark_passages(
        create_documents_df(spark, ROWS), make_benchmark(spark)
    )
    assert_rows_equal(
        cleaned_df, [(doc_id, expected_texts.get(text, text)) for doc_id, text in ROWS]
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "_gram_hash", lambda: size("gram").cast("long")
    )
    filtered_df = drop_contaminated(
        create_documents_df(spark, ROWS), make_benchmark(spark)
    )
    assert_rows_equal(
        filtered_df,
        [row for row in ROWS if row[1] not in (CONTAMINATED_TEXT, "a lazy dog")],
    )
