"""Identify languages with a byte-level bidirectional recurrent network.

Texts are split into chunks of ``CHUNK_BYTES`` and processed in batches, so one very long text costs no more than many
short ones. The network classifies each byte using left and right context within its chunk, and a document's
probabilities are mean-pooled over all its bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from weirhouse.functions.binding import with_column_evaluated_once
from weirhouse.llm.optimiser import minimise
from weirhouse.llm.recurrent import PADDING, Network
from weirhouse.llm.tables import (
    take_bounded_sample,
    flatten_struct,
    get_temp_column_names,
)

UNDETERMINED = "und"
CHUNK_BYTES = 64
_EXCERPT_CHARS = 256
_INFERENCE_BATCH_SIZE = 512
_TEXTS_PER_BATCH = 500
_TRAINING_BATCH_SIZE = 64
_PAD_BYTE = bytes([PADDING])


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: Network

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """Return mean-pooled probabilities of shape ``(n_texts, n_languages)``. Each text must be non-empty."""
        n_chunks = np.array([-(-len(text) // CHUNK_BYTES) for text in texts])
        chunks = _to_chunks(
            b"".join(
                text.ljust(n * CHUNK_BYTES, _PAD_BYTE)
                for text, n in zip(texts, n_chunks)
            )
        )
        batches = (
            chunks[start : start + _INFERENCE_BATCH_SIZE].T
            for start in range(0, len(chunks), _INFERENCE_BATCH_SIZE)
        )
        chunk_sums = np.concatenate(
            [self.network.probabilities(batch).sum(axis=1).T for batch in batches],
            dtype=float,
        )
        text_sums = np.add.reduceat(chunk_sums, np.cumsum(n_chunks) - n_chunks)
        return text_sums / text_sums.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    max_rows: int = 8000,
    n_hidden: int | None = None,
    steps: int = 250,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train on one random excerpt from each of at most ``max_rows`` rows, sampled evenly across languages.

    Rows with no label or no letters are ignored; if no rows remain, the model has no languages.
    ``n_hidden`` defaults to two hidden units per language in each direction, clamped between 8 and 64.
    """
    text, label = col("text"), col("label")
    df = labelled_docs.select(
        xxhash64(lit(seed), id_col, text_col), text_col, label_col
    ).toDF("draw", "text", "label")
    start = (
        pmod("draw", greatest(F.length(text) - _EXCERPT_CHARS + 1, lit(1))).cast("int")
        + 1
    )
    valid_df = df.where(label.isNotNull() & _has_letter(text))
    valid_df = valid_df.withColumn("text", substring(text, start, _EXCERPT_CHARS))
    sample = take_bounded_sample(valid_df, max_rows, col("draw"), label).collect()

    languages = sorted({row.label for row in sample})
    excerpts = [
        [row.text.encode() for row in sample if row.label == language]
        for language in languages
    ]
    rng = np.random.default_rng(seed)
    network = Network.random(
        n_hidden or min(max(8, 2 * len(languages)), 64), len(languages), rng
    )

    def sample_chunk(choices: list[bytes]) -> bytes:
        # Shorten some chunks to mimic the partial chunk at the end of a text.
        excerpt = choices[rng.integers(len(choices))]
        length = min(rng.integers(3, 4 * CHUNK_BYTES), CHUNK_BYTES)
        offset = rng.integers(max(1, len(excerpt) - length + 1))
        return excerpt[offset : offset + length].ljust(CHUNK_BYTES, _PAD_BYTE)

    def compute_batch_gradients() -> Network:
        labels = rng.integers(len(languages), size=_TRAINING_BATCH_SIZE)
        return network.gradients(
            _to_chunks(
                b"".join(sample_chunk(excerpts[lang_id]) for lang_id in labels)
            ).T,
            labels,
        )

    minimise(
        network, compute_batch_gradients, steps if len(languages) > 1 else 0, rate=0.05
    )
    return LanguageModel(tuple(languages), network)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language (ties broken alphabetically), and its probability ``score``.

    Texts that are null or contain no letters are labelled ``und`` with score 0, as are all texts if the model has no
    languages. Texts are never truncated. Only ``text_col`` is read, so null ids and duplicate rows need no special
    handling. Empty input returns no rows. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """

    @arrow_udf("lang_pred string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            texts.is_valid().to_numpy(zero_copy_only=False) & bool(model.languages)
        )
        for start in range(0, len(valid_indices), _TEXTS_PER_BATCH):
            batch_indices = valid_indices[start : start + _TEXTS_PER_BATCH]
            probabilities = model.pool(texts.take(batch_indices).to_pylist())
            labels[batch_indices] = np.array(model.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[batch_indices] = probabilities.max(axis=1).round(4)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    (pred_col,) = get_temp_column_names(docs, 1)
    text = col(text_col)
    return flatten_struct(
        with_column_evaluated_once(
            docs, pred_col, classify(when(_has_letter(text), text.cast("binary")))
        ),
        pred_col,
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows for which ``identify_language`` detects a language with at least ``min_score``, unmodified.

    The default threshold keeps bilingual texts and drops texts with no dominant language. A model with no languages
    (trained without labelled rows) cannot score texts, so every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.where(_has_letter(col(text_col)))
    scored_df = identify_language(
        docs.select(col(text_col).alias("text"), struct("*").alias("row")), model
    )
    return scored_df.where(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _to_chunks(padded: bytes) -> np.ndarray:
    return np.frombuffer(padded, np.uint8).reshape(-1, CHUNK_BYTES)
