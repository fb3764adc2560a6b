"""Shared Spark session and data lake fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import lakes
from tests.helpers import settings
from weirhouse.operators.groups import HOT_KEY_ROWS_SETTING
from weirhouse.session import build_session
from weirhouse.sources import workspace

# Exercise the large-data code paths on small inputs by lowering the threshold for splitting hot keys and disabling
# automatic broadcast joins.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def working_folder(
    tmp_path_factory: pytest.TempPathFactory, monkeypatch: pytest.MonkeyPatch
) -> Path:
    """Redirect the shared workspace to a per-test temporary directory."""
    root = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(root))
    return root / "weirhouse"


@pytest.fixture(scope="session")
def sample_lake() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_lake(tmp_path_factory: pytest.TempPathFactory) -> str:
    return lakes.write_lake(
        tmp_path_factory.mktemp("awkward"), lakes.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory: pytest.TempPathFactory) -> str:
    return lakes.write_lake(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def lake(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample, edge-case and empty lakes. The edge-case lake uses ``LARGE_DATA_CONF``."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_lake")
