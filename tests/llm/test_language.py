"""Tests for language identification and the underlying recurrent network."""

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from tests.helpers import assert_rows_equal, read_records
from tests.llm.corpora import (
    create_documents_df,
    create_df,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
    write_corpus,
)
from weirhouse.llm import queries
from weirhouse.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from weirhouse.llm.recurrent import PADDING, Network
from weirhouse.llm.tables import take_bounded_sample

# "up" and "down" use the same letters in reverse order, so only a sequence model can distinguish them.
SYLLABLES = {"up": ["abc", "abcabc"], "down": ["cba", "cbacba"], "other": ["да", "нет"]}


def generate_language_text(language: str, seed: int, n_words: int = 30) -> str:
    return " ".join(Random(seed).choices(SYLLABLES[language], k=n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(language, seed), language)
        for seed in range(20)
        for language in SYLLABLES
    ]
    rows += [(None, None, "ghost"), (1, "123", "ghost"), (2, "abc", None)]
    return fit_language_model(
        add_conflicting_columns(
            create_df(spark, rows, "doc_id bigint, text string, lang string")
        ),
        steps=120,
    )


def test_predicts_language_of_held_out_documents(spark, corpus):
    docs = {row["doc_id"]: row for row in read_records(corpus, "documents")}
    predictions = queries.language_predictions(spark, corpus).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(docs)
    is_correct = []
    for row in predictions:
        text = docs[row.doc_id]["text"] or ""
        language = docs[row.doc_id]["lang"]
        assert (
            row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
            and 0 <= row.score <= 1
        )
        assert (row.lang_pred != "und") == any(map(str.isalpha, text))
        if row.held_out and language and row.lang_pred != "und":
            is_correct.append(row.lang_pred == language)
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    languages = [
        "other" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else "up"
        for doc_id in range(40)
    ]
    docs = [
        (doc_id, generate_language_text(language, doc_id), language, language, None)
        for doc_id, language in enumerate(languages)
    ]
    predictions_df = queries.language_predictions(
        spark, write_corpus(tmp_path, {"documents": docs})
    )
    assert {row.lang_pred for row in predictions_df.collect()} == {"up"}


def test_scores_are_pooled_over_full_text_regardless_of_other_columns(spark, model):
    mostly_down = f"{generate_language_text('up', 50, 10_000)} {generate_language_text('down', 51, 30_000)}"
    expected = {
        generate_language_text(language, 60): (language, 1) for language in SYLLABLES
    }
    expected |= {
        mostly_down: ("down", 0.75),
        None: ("und", 0),
        "": ("und", 0),
        "12 + 3": ("und", 0),
    }
    rows = [(doc_id, text) for text in expected for doc_id in (1, 1, None)]
    actual = check_and_drop_conflicting_columns(
        identify_language(
            add_conflicting_columns(create_documents_df(spark, rows), "score"), model
        )
    )
    assert model.languages == ("down", "other", "up") and len(actual) == len(rows)
    for row in actual:
        language, score = expected[row["text"]]
        assert (row["lang_pred"], row["score"]) == (
            language,
            pytest.approx(score, abs=0.05),
        )


def test_drops_texts_without_dominant_language(spark, model):
    texts = [
        generate_language_text("up", 70),
        " ".join(generate_language_text(language, 71, 200) for language in SYLLABLES),
        "...",
        None,
    ]
    actual = check_and_drop_conflicting_columns(
        filter_by_language_score(
            add_conflicting_columns(
                create_documents_df(spark, enumerate(texts)), "score"
            ),
            model,
        )
    )
    assert actual == [{"doc_id": 0, "text": texts[0], "score": "mine"}]


def test_drops_only_texts_without_letters_when_corpus_is_unlabeled(spark):
    rows = [
        (1, generate_language_text("up", 80), None),
        (None, generate_language_text("other", 81), None),
        (2, "...", None),
        (3, None, "ghost"),
    ]
    docs_df = create_df(spark, rows, "doc_id bigint, text string, lang string")
    assert_rows_equal(
        filter_by_language_score(docs_df, fit_language_model(docs_df)), rows[:2]
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(weights.astype(float) for weights in Network.random(3, 2, rng)))
    symbols = np.array([[1, 2, 3, 1], [2, 2, PADDING, PADDING]], np.uint8).T
    labels = np.array([0, 1])

    def compute_loss(perturbed_network: Network) -> float:
        label_probs = perturbed_network.probabilities(symbols)[labels, :, [0, 1]]
        return -np.log(label_probs[symbols.T != PADDING]).mean()

    for name, weights, gradient in zip(
        Network._fields, network, network.gradients(symbols, labels)
    ):
        step = rng.normal(0, 1e-6, weights.shape)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weights + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_training_sample_is_bounded_and_balanced_across_groups(spark):
    df = spark.range(10_000).selectExpr(
        "id", "IF(id < 5, 'tiny', IF(id < 500, 'rare', 'common')) AS group"
    )
    sizes = dict(
        take_bounded_sample(df, 205, xxhash64("id"), col("group"))
        .groupBy("group")
        .count()
        .collect()
    )
    assert (
        sum(sizes.values()) == 205 and sizes["tiny"] == 5 and 70 < sizes["rare"] < 130
    )
