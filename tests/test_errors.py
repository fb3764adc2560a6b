"""Tests for parsing, encoding and grouping error messages. All messages are synthetic, many deliberately malformed."""

import json
from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import assert_rows_equal, read_records
from tests.lakes import JSON_TEXTS, write_lake
from weirhouse.functions.error_wording import normalise_error_message
from weirhouse.functions.json_text import (
    to_json_literal,
    parse_json_object,
    extract_string_fields,
)
from weirhouse.plans import errors, runs


def test_error_chain_encoding_matches_json_dumps(spark, lake):
    errors_by_id = {row["error_id"]: row for row in read_records(lake, "raised_errors")}

    def encode_chain(error):
        chain = []
        while error and error["is_captured"]:
            if error in chain:
                return None, None
            chain.append(error)
            error = errors_by_id.get(error["cause_id"])
        nested = (error["error_text"] or "") if error else "None"
        for node in reversed(chain):
            text = node["error_text"] or ""
            source = node["error_source"]
            message = (
                text
                if source is None and node["cause_id"] is None
                else f"Error at '{source}': {text}"
            )
            nested = {"message": message, "source": source, "original_error": nested}
        return json.dumps(nested), len(chain)

    expected = [
        (error_id, *encode_chain(error))
        for error_id, error in errors_by_id.items()
        if error["is_captured"]
    ]
    assert_rows_equal(errors.encode_error_chains(spark, lake), expected)


def generate_mutated_json(n_samples):
    rng = Random(0)
    tokens = [
        *"{}[]\",:\\ \n\t\x0b\x00/#*-+.0e'é😀\ufeff",
        "null",
        "NaN",
        '"message"',
        "\\u00e9",
        "",
    ]
    for _ in range(n_samples):
        text = rng.choice(JSON_TEXTS)
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(tokens)
                + text[position + rng.randrange(2) :]
            )
        yield text


def test_strict_json_functions_match_stdlib_on_mutated_input(spark):
    def parse_expected_fields(text):
        try:
            parsed = json.loads(text, parse_constant=int)
        except ValueError:
            return None
        if not isinstance(parsed, dict):
            return None
        values = (parsed.get("message"), parsed.get("source"))
        return tuple(
            value.encode(errors="replace").decode() if isinstance(value, str) else None
            for value in values
        )

    texts = set(generate_mutated_json(20_000))
    text_col = col("value")
    actual_df = spark.createDataFrame(list(texts), "string").select(
        text_col,
        extract_string_fields(text_col, "message", "source"),
        to_json_literal(text_col),
    )
    assert_rows_equal(
        actual_df,
        [(text, parse_expected_fields(text), json.dumps(text)) for text in texts],
    )


def test_root_cause_is_extracted_at_any_nesting_depth(spark, tmp_path):
    error_json = (
        '{"message": "[{", "original_error": ' * 12_000 + '"root"' + "}" * 12_000
    )
    entries = [
        (
            run_id,
            "flow",
            None,
            {"PipelineExecution": text},
            0,
            0.0,
            datetime(2024, 5, 1),
        )
        for run_id, text in enumerate([error_json, error_json[:-1]])
    ]
    causes_df = runs.run_failure_causes(
        spark, write_lake(tmp_path, {"run_log": entries})
    )
    assert_rows_equal(
        causes_df.select("run_id", "n_levels", "root_error"),
        [(0, 12_000, "root"), (1, 0, error_json[:-1])],
    )


def test_json_parsing_is_independent_of_nesting_depth():
    for text in generate_mutated_json(60):
        shallow, deep = (
            parse_json_object(f'{{"pad": {"[" * n}{"]" * n}, "value": {text}}}')
            for n in (1, 11_000)
        )
        assert (shallow and shallow | {"pad": None}) == (deep and deep | {"pad": None})


@pytest.mark.parametrize(
    "text",
    [
        "Record 17 of gs://bucket/a/b_1.csv stops on node-3.example",
        "[worker 2] Attempt 3: RECORD 4 OF /mnt/x.csv STOPS ON flow_a\n\tat some.frame(12)\n\tat other.frame(1)",
        '{"message": "Record 1 of s3://b/c stops on h1", "source": "Reader", "code": 7}',
        ' {"error": {"message": "Record 1.5 of a/b stops on h1"}}',
        "{'message': 'Record 1 of a/b stops on h1'}",
        '{"message": "Record 1 of a/b stops on h1", "sou',
        "{Record 1 of a/b stops on h1}",
    ],
)
def test_error_variants_normalise_to_same_message(spark, text):
    assert (
        spark.range(1).select(normalise_error_message(lit(text))).first()[0]
        == "record <number> of <path> stops on <name>"
    )


def test_messages_differing_by_one_token_share_a_pattern(spark, tmp_path):
    messages = [
        f"Column {name} is absent from gs://b/{n}.csv"
        for n, name in enumerate(["alto", "ancho", "peso", "peso"])
    ]
    messages += [
        "Disk of the node is full",
        "Disk of the node is slow",
        "x.txt is not a Parquet file",
        None,
    ]
    rows = [
        (n, None, None, datetime(2024, 5, n + 1), False, None, message, None)
        for n, message in enumerate(messages)
    ]
    groups_df = errors.unknown_error_groups(
        spark, write_lake(tmp_path, {"raised_errors": rows + rows[:1]})
    )
    assert_rows_equal(
        groups_df.select("pattern", "n_errors", "n_wordings", "example_error_id"),
        [
            ("column <*> is absent from <path>", 4, 3, 0),
            ("disk of the node is full", 1, 1, 4),
            ("disk of the node is slow", 1, 1, 5),
            ("", 1, 1, 7),
        ],
    )


def test_every_unknown_error_is_in_one_group(spark, lake):
    unknown_df = errors.classify_read_errors(spark, lake).where(
        col("parquet_message").startswith("Unknown error")
    )
    assert (
        sum(
            group.n_errors
            for group in errors.unknown_error_groups(spark, lake).collect()
        )
        == unknown_df.count()
    )
