import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from foldcensus.plans.folders import Folders
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        # Retry a failed task once, to mimic task retries on a cluster.
        SparkSession.builder.master("local[4,2]")
        # Recovery tests lose shuffle files far more often than a cluster would.
        .config("spark.stage.maxConsecutiveAttempts", "50")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must not depend on the session time zone, so test with an unusual one.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["awkward_tables", "sample_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folders(tmp_path) -> Folders:
    return Folders.under(str(tmp_path))
