"""Shared corpus fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.helpers import settings
from tests.llm import corpora
from weirhouse.llm.tables import BROADCAST_BYTES_SETTING


@pytest.fixture
def without_broadcasts(spark: SparkSession, as_if_large: None) -> Iterator[None]:
    with settings(spark, {BROADCAST_BYTES_SETTING: "-1"}):
        yield


@pytest.fixture(scope="session")
def awkward_corpus(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return corpora.write_corpus(
        tmp_path_factory.mktemp("awkward_corpus"), corpora.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpora.write_corpus(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["sample_lake", "awkward_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample, edge-case and empty corpora. Broadcasts are disabled for the edge-case corpus."""
    if request.param == "awkward_corpus":
        request.getfixturevalue("without_broadcasts")
    return request.getfixturevalue(request.param)
