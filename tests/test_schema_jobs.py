"""Tests that the schema jobs match a simple recursive reference implementation."""

from collections import defaultdict
from itertools import pairwise

from tests.brute_force import iter_fields, diff_schemas, parse_schema_json
from tests.helpers import assert_rows_equal, read_records
from tests.lakes import write_lake
from weirhouse.plans import lake_tables


def versions_by_table(lake):
    versions = defaultdict(list)
    for row in sorted(
        read_records(lake, "table_schemas"), key=lambda row: row["commit_version"]
    ):
        if schema := parse_schema_json(row["schema_json"]):
            versions[row["table_id"]].append((row["commit_version"], schema))
    return versions


def test_field_catalog(spark, lake):
    expected = [
        (
            table_id,
            version,
            ".".join(path),
            len(path),
            dtype if isinstance(dtype, str) else dtype[0],
            nullable,
        )
        for table_id, (*_, (version, schema)) in versions_by_table(lake).items()
        for path, dtype, nullable, _ in iter_fields(schema)
    ]
    assert_rows_equal(lake_tables.schema_field_catalog(spark, lake), expected)


def test_required_schema_diff(spark, lake):
    versions = versions_by_table(lake)
    expected = [
        (flow["entity"], *difference)
        for flow in read_records(lake, "flows")
        if (required_schema := parse_schema_json(flow["required_schema"]))
        and flow["table_id"] in versions
        for difference in diff_schemas(
            required_schema, versions[flow["table_id"]][-1][1]
        )
    ]
    assert_rows_equal(lake_tables.required_schema_diff(spark, lake), expected)


def test_schema_evolution(spark, lake):
    expected = [
        (table_id, version, previous_version, *difference)
        for table_id, versions in versions_by_table(lake).items()
        for (previous_version, old_schema), (version, new_schema) in pairwise(versions)
        for difference in diff_schemas(old_schema, new_schema, "dropped", "added")
    ]
    assert_rows_equal(lake_tables.schema_evolution(spark, lake), expected)


def test_handles_deeply_nested_schemas(spark, tmp_path):
    def make_schema_json(depth):
        nested_type = (
            '{"type": "array", "containsNull": true, "elementType": ' * depth
            + '"long"'
            + "}" * depth
        )
        field = f'{{"name": "a", "type": {nested_type}, "nullable": true, "metadata": {{}}}}'
        return f'{{"type": "struct", "fields": [{field}]}}'

    lake = write_lake(
        tmp_path,
        {
            "table_schemas": [
                (1, 0, make_schema_json(1500)),
                (1, 1, make_schema_json(12_000)),
            ]
        },
    )
    assert_rows_equal(
        lake_tables.schema_field_catalog(spark, lake), [(1, 1, "a", 1, "array", True)]
    )
    assert_rows_equal(
        lake_tables.schema_evolution(spark, lake), [(1, 1, 0, "a", "retyped")]
    )
