"""Filter URLs with association rules: token itemsets that almost always imply "block" in the labelled data.

FP-growth finds the frequent itemsets among blocked URLs. They are matched through an inverted index, first to compute
their support and confidence over all labelled URLs and later to classify. Regardless of the number of URLs, the index
holds at most ``2 / min_support`` times as many itemsets as an average blocked URL. It is therefore shipped in the task
closure, and classification needs no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    get,
    lit,
    md5,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from weirhouse.llm.itemsets import find_candidate_itemsets
from weirhouse.llm.tables import broadcast_if_small, get_temp_column_names
from weirhouse.llm.urls import SiteRule, match_site_rule, url_host, url_path, url_tokens
from weirhouse.session import spread
from weirhouse.sources.workspace import store


class BlockRule(NamedTuple):
    """Block URLs with all ``tokens`` (rarest first). ``support`` is the blocked count, ``confidence`` the fraction."""

    tokens: tuple[str, ...]
    support: int
    confidence: float


def mine_block_rules(
    labelled_df: DataFrame,
    *,
    min_support: float = 0.002,
    min_urls: int = 3,
    min_confidence: float = 0.95,
    max_rule_tokens: int = 3,
    url_col: str = "url",
    label_col: str = "blocked",
) -> list[BlockRule]:
    """Mine block rules, sorted by descending confidence, then descending support, then tokens.

    A rule must match at least the fraction ``min_support`` of blocked URLs and at least ``min_urls`` of them, and must
    not contain a shorter rule. URLs are never truncated. Tokens that occur in exactly the same URLs would produce
    redundant itemsets, so multi-token rules use only the lexicographically first one. Duplicate rows count once, and
    rows with a null URL or label are ignored. If no URLs are blocked, no rules are returned.
    """
    examples = (
        labelled_df.select(url_col, label_col)
        .toDF("url", "blocked")
        .dropna()
        .distinct()
    )
    examples = examples.select(
        md5("url").alias("key"), "blocked", url_tokens(col("url")).alias("tokens")
    )
    examples, metrics = store(examples, blocked=count_if("blocked"))
    min_count = max(min_urls, math.ceil(min_support * metrics["blocked"]))
    itemsets = _find_candidate_itemsets(
        examples, min_count, min_confidence, max_rule_tokens
    )

    matched_df = spread(examples).withColumn(
        "rule", _match_itemsets(col("tokens"), itemsets)
    )
    rule_stats = (
        matched_df.withColumn("rule", explode_outer("rule"))
        .groupBy("rule")
        .agg(*_rule_metrics())
    )
    accepted_rows = rule_stats.where(
        (col("support") >= min_count) & (col("confidence") >= min_confidence)
    ).collect()
    rules = [
        BlockRule(itemsets[itemset_id], *stats)
        for itemset_id, *stats in accepted_rows
        if itemset_id is not None
    ]
    rule_itemsets = {rule.tokens for rule in rules}

    def contains_shorter_rule(rule: BlockRule) -> bool:
        return any(
            subset in rule_itemsets
            for size in range(1, len(rule.tokens))
            for subset in combinations(rule.tokens, size)
        )

    minimal_rules = (rule for rule in rules if not contains_shorter_rule(rule))
    return sorted(
        minimal_rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def classify_urls(
    pages: DataFrame,
    mined_rules: Sequence[BlockRule],
    site_rules: Sequence[SiteRule] = (),
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching site ``rule`` and first matching ``mined_rule`` (if any), and ``verdict``.

    Site rules take precedence; otherwise a URL is blocked if it contains all tokens of a mined rule. A URL that is
    null, empty or missing ``://`` has no host, path or tokens and is allowed. Long URLs are never truncated. No other
    column is read, so null ids and duplicate rows need no special handling. Empty input returns no rows; existing
    columns with the same names as the output columns are replaced.
    """
    url, (rule_ids_col, host_col, path_col, rule_col) = col(
        url_col
    ), get_temp_column_names(pages, 4)
    matched_rule_ids = _match_itemsets(
        url_tokens(url), [rule.tokens for rule in mined_rules]
    )
    matched_df = pages.withColumns(
        {
            rule_ids_col: matched_rule_ids,
            host_col: url_host(url),
            path_col: url_path(url),
        }
    )
    matched_df = matched_df.withColumn(
        rule_col, match_site_rule(col(host_col), col(path_col), site_rules)
    )
    rule_names = split(
        lit("\n".join(" ".join(sorted(rule.tokens)) for rule in mined_rules)), "\n"
    )
    columns = {
        "host": col(host_col),
        "path": col(path_col),
        "rule": col(rule_col)["rule"],
        "mined_rule": get(rule_names, array_min(rule_ids_col)),
        "verdict": coalesce(
            col(rule_col)["verdict"],
            when(F.size(rule_ids_col) > 0, "block").otherwise("allow"),
        ),
    }
    return matched_df.withColumns(columns).drop(
        rule_ids_col, host_col, path_col, rule_col
    )


def _rule_metrics() -> list[Column]:
    return [
        count_if("blocked").alias("support"),
        avg(col("blocked").cast("int")).alias("confidence"),
    ]


def _find_candidate_itemsets(
    examples: DataFrame, min_count: int, min_confidence: float, max_tokens: int
) -> list[tuple[str, ...]]:
    """Return the candidate itemsets for rules, each ordered with its rarest token first."""
    tokens_df = examples.withColumn("token", explode("tokens"))
    token_stats = tokens_df.groupBy("token").agg(
        *_rule_metrics(), bit_xor(xxhash64("key", "blocked")).alias("urls")
    )
    frequent_tokens = broadcast_if_small(token_stats.where(col("support") >= min_count))

    # A token that already qualifies as a rule is excluded from longer rules.
    low_confidence_tokens = frequent_tokens.where(col("confidence") < min_confidence)
    candidate_tokens = broadcast_if_small(
        low_confidence_tokens.groupBy("urls", "support")
        .agg(F.min("token").alias("token"))
        .select("token")
    )
    baskets = tokens_df.where("blocked").join(candidate_tokens, "token").groupBy("key")
    mined_itemsets = find_candidate_itemsets(
        baskets.agg(collect_list("token").alias("items")), min_count, max_tokens
    )
    itemsets = mined_itemsets.where(F.size("items") > 1).union(
        frequent_tokens.select(array("token"))
    )

    rarest_first = sort_array(
        collect_list(struct(col("support") / col("confidence"), "token"))
    )["token"]
    itemset_tokens = itemsets.withColumn("token", explode("items")).join(
        frequent_tokens, "token"
    )
    return sorted(
        tuple(tokens)
        for _, tokens in itemset_tokens.groupBy("items").agg(rarest_first).collect()
    )


def _match_itemsets(tokens: Column, itemsets: Sequence[tuple[str, ...]]) -> Column:
    """Return the indices of the itemsets that are subsets of ``tokens``, using an inverted index on the first token."""
    index = defaultdict(list)
    for itemset_id, itemset in enumerate(itemsets):
        index[itemset[0]].append((itemset_id, frozenset(itemset)))

    def match_tokens(token_set: set[str]) -> list[int]:
        return [
            itemset_id
            for token in token_set
            for itemset_id, required in index.get(token, ())
            if required <= token_set
        ]

    @arrow_udf("array<int>")
    def match_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [sorted(match_tokens(set(row_tokens))) for row_tokens in batch.to_pylist()],
            pa.list_(pa.int32()),
        )

    return match_batch(tokens)
