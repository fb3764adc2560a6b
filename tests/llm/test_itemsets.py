"""Tests for frequent itemset mining against brute-force counts."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.llm.corpora import create_df
from weirhouse.llm.itemsets import find_candidate_itemsets


@pytest.mark.parametrize(
    "narrow_items",
    [0, 4, 8, 12],
    ids=["all wide", "half wide", "few wide", "none wide"],
)
def test_candidates_include_all_frequent_itemsets_for_any_basket_split(
    spark, narrow_items
):
    rng = Random(0)
    baskets = [rng.sample(range(12), rng.randrange(9)) for _ in range(200)] + [
        list(range(12))
    ] * 3
    support = Counter(
        items
        for basket in baskets
        for size in (1, 2, 3)
        for items in combinations(sorted(basket), size)
    )
    baskets_df = create_df(spark, [(basket,) for basket in baskets], "items array<int>")
    actual = Counter(
        tuple(items)
        for (items,) in find_candidate_itemsets(
            baskets_df, 16, 3, narrow_items
        ).collect()
    )
    assert all(actual[items] == 1 for items, count in support.items() if count >= 16)
    assert all(support[items] >= 8 for items in actual)
