"""Tests for URL filtering with site rules and mined block rules. All URLs are synthetic."""

import re
from collections import Counter
from itertools import combinations, product
from random import Random

from tests.helpers import read_records
from tests.llm.corpora import (
    create_df,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
    write_corpus,
)
from weirhouse.llm import queries
from weirhouse.llm.url_filter import classify_urls, mine_block_rules
from weirhouse.llm.urls import SiteRule

LABELLED_SCHEMA = "url string, blocked boolean"


def assert_site_rules(spark, corpus: str) -> list:
    urls = {row["page_id"]: row["url"] or "" for row in read_records(corpus, "pages")}
    verdicts = queries.url_verdicts(spark, corpus).collect()
    assert sorted(row.page_id for row in verdicts) == sorted(urls)
    for row in verdicts:
        host, slash, path = re.split("[?#]", urls[row.page_id].partition("://")[2])[
            0
        ].partition("/")
        host, path = host.encode().lower().decode(), slash + path
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.SITE_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        rule = max(matching_rules, key=len, default=None)
        assert row[1:5] == (
            host,
            path,
            rule,
            matching_rules.get(rule, "block" if row.mined_rule else "allow"),
        )
    return verdicts


def test_matching_site_rules_take_precedence(spark, corpus):
    assert_site_rules(spark, corpus)


def test_handles_edge_case_urls_and_blocks_unwanted_hosts(spark, tmp_path):
    edge_cases = [
        "HTTP://WWW.Example.COM/en/x",
        "x://notexample.com/en/",
        "a://example.com/EN/",
        "b://example.com",
        "com/",
    ]
    edge_cases += [
        "://com/?://net/es/",
        "c://É.net/fr/\n#",
        "d://a.net:80/es/",
        "e://a.net?/es/",
        "f://a.www.example.com/en/",
    ]
    unwanted_urls = [f"https://casino-night.example.org/{i}" for i in range(4)]
    pages = [
        (i, url, None)
        for i, url in enumerate(
            [*edge_cases, *unwanted_urls, "https://garden.example.org/1"]
        )
    ]
    verdicts = assert_site_rules(spark, write_corpus(tmp_path, {"pages": pages}))
    assert {
        row.host for row in verdicts if row.verdict == "block" and not row.rule
    } == {"casino-night.example.org"}


def test_mined_rules_match_brute_force(spark):
    rng = Random(0)
    words = ["free", "chips", "fish", "cheap", "pills", "news", "win"]
    paths = [sorted(rng.sample(words, 3)) for _ in range(400)]
    labels = [
        {"free", "chips"} <= {*path} or "pills" in path and rng.random() < 0.97
        for path in paths
    ]
    path_itemsets = [
        [items for size in (1, 2, 3) for items in combinations(path, size)]
        for path in paths
    ]
    n_total = Counter(items for itemsets in path_itemsets for items in itemsets)
    n_blocked = Counter(
        items
        for itemsets, label in zip(path_itemsets, labels)
        if label
        for items in itemsets
    )
    strong_rules = {
        items
        for items, support in n_blocked.items()
        if support >= 5 and support / n_total[items] >= 0.9
    }
    minimal_rules = [
        items
        for items in strong_rules
        if not any({*other} < {*items} for other in strong_rules)
    ]

    rows = [
        (f"x:///{'/'.join(path)}/{i}", label)
        for i, (path, label) in enumerate(zip(paths, labels))
    ]
    training_df = create_df(
        spark, [*rows, *rows[:50], (None, True), ("x:///news", None)], LABELLED_SCHEMA
    )
    expected = [
        (
            [f"path:{word}" for word in rule],
            n_blocked[rule],
            n_blocked[rule] / n_total[rule],
        )
        for rule in minimal_rules
    ]
    assert {("pills",), ("chips", "free")} <= {*minimal_rules}
    mined_rules = mine_block_rules(training_df, min_urls=5, min_confidence=0.9)
    assert sorted(
        (sorted(tokens), *metrics) for tokens, *metrics in mined_rules
    ) == sorted(expected)


def test_handles_long_urls_null_ids_duplicate_rows_and_conflicting_columns(spark):
    long_path = "/".join(map("".join, product("abcdefgh", repeat=4)))
    examples = [
        (f"x://{host}.test/{long_path}/{i}", host == "bad")
        for host in ("bad", "good")
        for i in range(5)
    ]
    mined_rules = mine_block_rules(create_df(spark, examples, LABELLED_SCHEMA))
    expected = {
        "x://m.bad.test/" + "z/" * 50_000: "block",
        "x://bad.test/ok/": "allow",
        "x://good.test/bad": "allow",
    }
    expected |= {None: "allow", "": "allow"}
    rows = [(page_id, url) for url in expected for page_id in (1, 1, None)]
    pages_df = add_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string"), "host", "tokens"
    )
    actual = check_and_drop_conflicting_columns(
        classify_urls(pages_df, mined_rules, [SiteRule("allow", "bad.test", "/ok/")])
    )
    assert len(actual) == len(rows) and all(
        row["verdict"] == expected[row["url"]] for row in actual
    )


def test_finds_rule_despite_many_higher_confidence_tokens(spark):
    decoys = [a + b for a in "abcd" for b in "abcd"]
    paths = [
        ([*decoys, "free", "chips"], True),
        (decoys, False),
        *(([decoy], False) for decoy in decoys),
    ]
    paths += [([*decoys, word], False) for word in ("free", "chips")] + [
        (["free"], False),
        (["chips"], False),
    ] * 9
    rows = [
        (f"x:///{'/'.join(path)}/{i}", label)
        for i, (path, label) in enumerate(paths * 5)
    ]
    ((tokens, *metrics),) = mine_block_rules(create_df(spark, rows, LABELLED_SCHEMA))
    assert (sorted(tokens), metrics) == (["path:chips", "path:free"], [5, 1.0])
