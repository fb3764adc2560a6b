"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from functools import partial
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    create_df,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from weirhouse.llm import near_duplicates, queries, queries_sql
from weirhouse.llm.components import connected_components
from weirhouse.llm.minhash import TensoredMinHash
from weirhouse.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
)


def brute_force_components(
    texts: dict[int, str], shingle_size: int = 5
) -> dict[int, int]:
    words_by_id = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles_by_id = {
        doc_id: {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        }
        for doc_id, words in words_by_id.items()
        if words
    }
    components = {doc_id: doc_id for doc_id in texts}
    for (id_a, a), (id_b, b) in combinations(shingles_by_id.items(), 2):
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and 5 * len(
            a & b
        ) >= 4 * len(a | b):
            low, high = sorted((components[id_a], components[id_b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return components


def test_groups_match_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, corpus),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        corpus,
    )


def test_skewed_buckets_yield_exact_components_with_few_comparisons(spark, monkeypatch):
    base = generate_text(0, 150)
    passage = generate_text(1, 80)
    texts = [base, *(apply_random_edits(base, seed, seed % 6) for seed in range(200))]
    texts += [
        passage,
        *(
            f"{passage} {generate_text(seed, 21 + seed % 20)}"
            for seed in range(10, 210)
        ),
    ]
    # Pairs that reach the similarity threshold only because both append the same words to the shared passage.
    texts += [
        f"{passage} {generate_text(300 + seed // 2, 12)} {generate_text(1000 + seed, 10)}"
        for seed in range(80)
    ]
    # Variants of a text that is not in the corpus; almost all pairs fall just below the similarity threshold.
    for seed in range(300):
        words = generate_text(5, 150).split()
        for i in Random(seed).sample(range(150), 3):
            words[i] = f"edit{seed}"
        texts.append(" ".join(words))
    # A chain in which each text is a small edit of the previous one.
    for seed in range(40):
        texts.append(
            apply_random_edits(texts[-1] if seed else generate_text(2, 150), seed, 2)
        )
    texts_by_id = dict(zip(Random(0).sample(range(10_000), len(texts)), texts))

    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    monkeypatch.setattr(
        near_duplicates,
        "block_join",
        partial(near_duplicates.block_join, block_rows=20),
    )
    actual_df = near_duplicate_components(
        create_documents_df(spark, texts_by_id.items())
    )
    assert_rows_equal(
        actual_df.select("doc_id", "component_id"),
        brute_force_components(texts_by_id).items(),
    )
    assert pair_counts[1] > 0 and sum(pair_counts) < 8 * len(texts)


def test_handles_threshold_boundary_null_ids_duplicate_rows_and_conflicting_columns(
    spark,
):
    words = generate_text(3, 14).split()
    unrelated = generate_text(4, 30)
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:12], words[3:])
    )
    rows = [
        (1, full_text),
        (1, full_text),
        (2, at_threshold),
        (3, below_threshold),
        (None, full_text),
    ]
    rows += [(2, unrelated), (4, unrelated), (5, None), (6, "")]
    actual = check_and_drop_conflicting_columns(
        drop_near_duplicates(
            add_conflicting_columns(
                create_documents_df(spark, rows), "size", "component"
            )
        )
    )
    expected = [row for row in rows if row[0] not in (2, 4)]
    assert sorted(((row["doc_id"], row["text"]) for row in actual), key=repr) == sorted(
        expected, key=repr
    )


def test_half_band_collision_rate_matches_theoretical_rate(spark):
    minhash = TensoredMinHash()
    texts = [generate_text(seed, 104).split() for seed in range(400)]
    pairs_df = create_df(
        spark,
        [(" ".join(words), " ".join(words[:84])) for words in texts],
        "a string, b string",
    )
    half_bands = pairs_df.select(
        *(minhash.sketch(col(side))["halves"] for side in "ab")
    ).collect()
    collisions = [
        [hash_a == hash_b for hash_a, hash_b in zip(*pair)] for pair in half_bands
    ]
    assert sum(map(sum, collisions)) / (
        len(texts) * 2 * minhash.n_halves
    ) == pytest.approx(0.8**3, abs=0.02)
    assert all(
        any(matches[: minhash.n_halves]) and any(matches[minhash.n_halves :])
        for matches in collisions
    )
    assert 2 * (1 - 0.8**3) ** minhash.n_halves <= minhash.miss_rate


def test_connected_components_of_long_chain_star_and_cycles(spark):
    chain = Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    expected = [
        *((node, 0) for node in range(1, 200)),
        *((node, 500) for node in [*range(501, 600), 999]),
        (701, 700),
    ]
    assert_rows_equal(
        connected_components(create_df(spark, edges, "a bigint, b bigint")), expected
    )
