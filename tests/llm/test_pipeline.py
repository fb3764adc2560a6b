"""End-to-end tests for the corpus pipeline, from raw documents to a training mix."""

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from tests.helpers import read_records
from tests.llm.corpora import generate_edge_case_tables, add_conflicting_columns
from tests.llm.test_near_duplicates import brute_force_components
from weirhouse.llm import queries
from weirhouse.llm.tables import read_corpus
from weirhouse.sources.workspace import store


def test_each_stage_drops_only_expected_rows(spark, awkward_corpus):
    raw_df = read_corpus(spark, awkward_corpus, "documents")
    df = input_df = add_conflicting_columns(
        raw_df.union(raw_df.where("doc_id < 100")), "score", "kept", "position"
    )
    snapshots = [df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == input_df.columns
        df, _ = store(stage(spark, df, awkward_corpus))
        snapshots.append(df.collect())
    assert all(
        Counter(after) < Counter(before) for before, after in pairwise(snapshots[:-1])
    )
    input_rows, lang_filtered, exact_deduped, near_deduped, decontaminated, mix = (
        snapshots
    )

    assert Counter(lang_filtered) == Counter(
        row for row in input_rows if any(map(str.isalpha, row.text or ""))
    )
    worst_first = sorted(lang_filtered, key=lambda row: (len(row.text), -row.doc_id))
    assert Counter(exact_deduped) == Counter(
        {b"".join(row.text.encode().split()): row for row in worst_first}.values()
    )
    components = brute_force_components({row.doc_id: row.text for row in exact_deduped})
    assert {row.doc_id for row in near_deduped} == set(components.values())
    contaminated_ids = {
        row.doc_id
        for row in queries.contamination_report(spark, awkward_corpus)
        .where("contaminated")
        .collect()
    }
    assert {row.doc_id for row in decontaminated} == {
        row.doc_id for row in near_deduped
    } - contaminated_ids
    assert mix and {(row.doc_id, row.text) for row in mix} <= {
        (row.doc_id, row.text) for row in decontaminated
    }
    assert max(Counter(row.doc_id for row in mix).values()) == 3 and len(
        decontaminated
    ) < len(generate_edge_case_tables()["documents"])


def test_mix_word_count_approximates_retained_word_count(spark, sample_lake):
    mix = corpus_pipeline.run(spark, sample_lake).collect()
    retained_words = sum({row.source: row.source_size for row in mix}.values())
    total_words = sum(
        len(row["text"].split()) for row in read_records(sample_lake, "documents")
    )
    assert sum(row.size for row in mix) == pytest.approx(retained_words, rel=0.03)
    assert 0.7 * total_words < retained_words < 0.97 * total_words
    assert len({row.text for row in mix}) == len({row.doc_id for row in mix})


def test_empty_corpus_produces_empty_mix(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
