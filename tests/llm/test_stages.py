"""Tests for resuming pipeline runs and cleaning up intermediate data."""

import pytest

from tests.helpers import assert_rows_equal
from tests.llm.corpora import write_corpus
from weirhouse.llm.stages import finished_stages, run_stages
from weirhouse.sources.workspace import store


def make_filter_stage(condition: str):
    return lambda spark, docs_df, data_dir: store(docs_df)[0].where(condition)


@pytest.fixture
def ten_documents(spark, tmp_path_factory) -> str:
    docs = [(doc_id, f"text {doc_id}", None, None, None) for doc_id in range(10)]
    return write_corpus(tmp_path_factory.mktemp("ten_documents"), {"documents": docs})


def test_rerun_resumes_after_last_finished_stage(
    spark, ten_documents, working_folder, tmp_path
):
    output_dir = str(tmp_path)
    failing_stage = make_filter_stage("assert_true(doc_id < 8, 'cut short') IS NULL")
    with pytest.raises(Exception, match="cut short"):
        run_stages(
            spark,
            [("even", make_filter_stage("doc_id % 2 = 0")), ("small", failing_stage)],
            ten_documents,
            output_dir,
        )
    assert_rows_equal(
        finished_stages(spark, output_dir).select("stage", "n_rows"), [("even", 5)]
    )

    actual_df = run_stages(
        spark,
        [("even", failing_stage), ("small", make_filter_stage("doc_id < 5"))],
        ten_documents,
        output_dir,
    )
    assert_rows_equal(actual_df.select("doc_id"), [(0,), (2,), (4,)])
    assert_rows_equal(
        finished_stages(spark, output_dir).select("stage", "n_rows"),
        [("even", 5), ("small", 3)],
    )
    assert not list(working_folder.iterdir())


def test_stage_reruns_when_input_changes(spark, ten_documents, empty_corpus, tmp_path):
    odd_stage = ("odd", make_filter_stage("doc_id % 2 = 1"))
    small_stage = ("small", make_filter_stage("doc_id < 5"))
    assert run_stages(spark, [small_stage], ten_documents, str(tmp_path)).count() == 5
    assert (
        run_stages(
            spark, [odd_stage, small_stage], ten_documents, str(tmp_path)
        ).count()
        == 2
    )
    assert (
        run_stages(spark, [odd_stage, small_stage], empty_corpus, str(tmp_path)).count()
        == 0
    )
