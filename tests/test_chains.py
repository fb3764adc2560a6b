"""Tests for chain folding and lineage traversal with long chains, cycles and shared directories."""

from random import Random

import pytest
from pyspark.sql.functions import col, concat

from tests.helpers import assert_rows_equal, count_jobs
from weirhouse.operators import chains
from weirhouse.operators.chains import fold_chains
from weirhouse.operators.error_reports import encode_cause_chains
from weirhouse.operators.lineage import find_downstream_flows


def test_fold_chains_combines_values_in_chain_order(spark):
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    edges = [(i, i + 1, letter) for i, letter in enumerate(alphabet)]
    edges += [
        (100, 101, "x"),
        (101, 102, "y"),
        (102, 101, "z"),
        (103, 103, "s"),
        (104, None, "t"),
    ]
    expected = [(i, alphabet[i:]) for i in range(len(alphabet))] + [
        (node, None) for node in range(100, 104)
    ]
    folded_df = fold_chains(
        spark.createDataFrame(edges, "node int, next int, value string"), concat
    )
    assert_rows_equal(folded_df, [*expected, (104, "t")])


def test_job_count_grows_logarithmically_with_chain_length(spark):
    def run_fold(length):
        edges_df = spark.range(length).selectExpr(
            "id AS node", "id - 1 AS next", "1L AS value"
        )
        assert (
            fold_chains(edges_df, lambda left, right: left + right)
            .where("value = node + 1")
            .count()
            == length
        )

    assert count_jobs(spark, lambda: run_fold(200**2)) <= 2.2 * count_jobs(
        spark, lambda: run_fold(200)
    )


@pytest.mark.parametrize(("seed", "n_folders"), [(0, 25), (1, 50), (2, 60)])
def test_downstream_flows_match_breadth_first_search(spark, seed, n_folders):
    rng = Random(seed)
    folders = [None, *map(str, range(n_folders))]
    flows = [
        (f"flow{i}", rng.choice(folders), rng.choice(folders), i < 4) for i in range(90)
    ]

    visited = {entity: (0, entity) for entity, _, _, is_cause in flows if is_cause}
    distance = 0
    while frontier := [
        flow for flow in flows if flow[0] in visited and visited[flow[0]][0] == distance
    ]:
        distance += 1
        for entity, raw_path, _, _ in flows:
            causes = [
                visited[upstream[0]][1]
                for upstream in frontier
                if raw_path is not None and upstream[2] == raw_path
            ]
            if causes and entity not in visited:
                visited[entity] = distance, min(causes)

    flows_df = spark.createDataFrame(
        flows, "entity string, raw_path string, trusted_path string, is_cause boolean"
    )
    assert_rows_equal(
        find_downstream_flows(flows_df, col("is_cause")),
        [(entity, *lineage) for entity, lineage in visited.items()],
    )


def test_fan_in_from_unreachable_flows_does_not_add_an_iteration_per_node(spark):
    def run_traversal(length):
        flows = [
            (f"main{step}", str(step - 1), str(step), step == 0)
            for step in range(length)
        ]
        flows += [
            (f"side{step}", f"nowhere{step}", str(step), False)
            for step in range(length)
        ]
        flows_df = spark.createDataFrame(
            flows,
            "entity string, raw_path string, trusted_path string, is_cause boolean",
        )
        assert_rows_equal(
            find_downstream_flows(flows_df, col("is_cause")),
            [(f"main{step}", step, "main0") for step in range(length)],
        )

    assert count_jobs(spark, lambda: run_traversal(200)) <= 2 * count_jobs(
        spark, lambda: run_traversal(20)
    )


def test_error_text_of_cyclic_chains_is_not_checkpointed(spark, monkeypatch):
    checkpoints = []
    original_checkpoint = chains.checkpoint

    def checkpoint_spy(df, **metrics):
        checkpoints.append(original_checkpoint(df, **metrics))
        return checkpoints[-1]

    monkeypatch.setattr(chains, "checkpoint", checkpoint_spy)
    errors_df = spark.range(60).selectExpr(
        "id AS error_id",
        "IF(id < 10, nullif(id - 1, -1), 10) AS cause_id",
        "true AS is_captured",
        "'source' AS error_source",
        "IF(id < 10, 'finite', 'endless') AS error_text",
    )
    levels_df = encode_cause_chains(errors_df).select("error_id", "n_levels")
    assert_rows_equal(
        levels_df,
        [(error_id, error_id + 1 if error_id < 10 else None) for error_id in range(60)],
    )
    assert checkpoints and all(
        "endless" not in str(df.collect()) for df, _ in checkpoints
    )
