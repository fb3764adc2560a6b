"""Tests for listing flow input folders in an object store, using synthetic flows and objects."""

from datetime import datetime

import pytest
from pyarrow import fs

from tests.helpers import assert_rows_equal, count_shuffled_rows, write_files
from weirhouse.operators.flow_inputs import list_stored_inputs
from weirhouse.sources.directories import list_locations
from weirhouse.sources.locations import mounted

CHANGED_AT = datetime(2024, 5, 29)
FLOW_SCHEMA = "entity string, raw_path string"


@pytest.fixture
def put_objects(tmp_path):
    """Yield a function that writes one-byte objects to the bucket ``gs://b``."""
    with mounted("gs", fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())):
        yield lambda keys: write_files(
            tmp_path / "b", dict.fromkeys(keys, b"x"), CHANGED_AT
        )


def test_objects_in_single_flow_folder_are_not_shuffled(
    spark, as_if_large, put_objects
):
    # Use more folders than one task can list, so the flow must be propagated to subsequent tasks.
    exclusive_keys = [f"own/{i}/data" for i in range(500)]
    put_objects([*exclusive_keys, "shared/data"])
    flows = [
        ("alone", "gs://b/own"),
        ("first", "gs://b/shared"),
        ("second", "gs://b/shared"),
    ]
    listing_df = list_stored_inputs(spark.createDataFrame(flows, FLOW_SCHEMA))
    assert count_shuffled_rows(listing_df) <= len(flows) + 1
    expected_pairs = [
        *(("alone", key) for key in exclusive_keys),
        ("first", "shared/data"),
        ("second", "shared/data"),
    ]
    assert_rows_equal(
        listing_df,
        [(entity, "b", key, 1, CHANGED_AT) for entity, key in expected_pairs],
    )


def test_lists_objects_for_unnamed_duplicate_and_nested_flows(
    spark, as_if_large, put_objects
):
    keys = ["a/_x", "a/deep/.ñ %41", "c/x", "d/x", "e/x", "unread/x"]
    flow_prefixes = [
        ("outer", "a"),
        ("", "a/deep"),
        (None, "c"),
        ("twice", "d"),
        ("twice", "d"),
        (None, "e"),
        ("outer", "e"),
    ]
    unmatched_paths = [
        None,
        "",
        "b/a",
        "gs://b/",
        "gs://b/a/",
        "gs://b/c/../a",
        "gs://b/c/x",
        "gs://b/gone",
        "gs://gone/a",
    ]
    flows = [(entity, f"gs://b/{prefix}") for entity, prefix in flow_prefixes] + [
        ("idle", path) for path in unmatched_paths
    ]
    put_objects(keys)
    expected = [
        (entity, "b", key, 1, CHANGED_AT)
        for entity, prefix in flow_prefixes
        for key in keys
        if key.startswith(f"{prefix}/")
    ]
    assert_rows_equal(
        list_stored_inputs(spark.createDataFrame(flows, FLOW_SCHEMA)), expected
    )
    assert_rows_equal(list_stored_inputs(spark.createDataFrame([], FLOW_SCHEMA)), [])


def test_duplicate_location_is_listed_once(spark, put_objects):
    put_objects(["a/x"])
    locations_df = spark.createDataFrame(
        [(1, "gs://b/a"), (2, "gs://b/a"), (3, None)], "id int, location string"
    )
    assert_rows_equal(list_locations(locations_df), [("gs://b/a", "x", 1, CHANGED_AT)])
