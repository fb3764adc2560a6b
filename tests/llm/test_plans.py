"""The plans of the corpus jobs have the shapes that large data needs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import assert_rows_equal
from tests.llm.corpora import create_documents_df, apply_random_edits, generate_text
from tests.test_retries import fail_first_attempt
from weirhouse.llm import queries
from weirhouse.llm.exact_duplicates import drop_exact_duplicates
from weirhouse.llm.near_duplicates import drop_near_duplicates
from weirhouse.sources.workspace import store

JVM_ONLY_QUERIES = [
    queries.personal_data_report,
    queries.exact_duplicate_groups,
    queries.contamination_report,
    queries.curriculum_mix,
    queries.license_report,
]


@pytest.mark.parametrize("job", JVM_ONLY_QUERIES, ids=lambda job: job.__name__)
def test_no_step_runs_python_or_pairs_all_rows(
    spark, empty_corpus, without_broadcasts, monkeypatch, job
):
    plans, write = [], DataFrameWriter.parquet

    def note_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", note_and_write)
    store(job(spark, empty_corpus))
    assert not re.search(
        "Python|Pandas|Arrow|RDD|CartesianProduct|NestedLoopJoin", "".join(plans)
    )
    assert "".join(plans).count("BroadcastExchange") == (
        job == queries.contamination_report
    )


def test_tasks_that_are_lost_halfway_change_nothing(spark):
    rows = [
        (number, apply_random_edits(generate_text(number % 3, 200), number % 6, 1))
        for number in range(12)
    ]
    unique, _ = store(
        drop_exact_duplicates(fail_first_attempt(create_documents_df(spark, rows)))
    )
    assert_rows_equal(drop_near_duplicates(fail_first_attempt(unique)), rows[:3])
