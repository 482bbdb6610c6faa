import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from routeflow.operators.lookup import BROADCAST_THRESHOLD_KEY
from routeflow.session import configured
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import FolderTopicProducer


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session with one task retry and a large UTC offset, to expose retry and time zone bugs."""
    session = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(tmp_path):
    """An unused path with characters that globs and URIs treat specially."""
    return str(tmp_path / "out [1] 50%+")


@pytest.fixture
def inbox(spark, tmp_path):
    return FolderTopicProducer(spark, tmp_path / "inbox")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test twice: with broadcast joins enabled, then disabled to force shuffle joins."""
    no_broadcast_conf = {
        BROADCAST_THRESHOLD_KEY: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, no_broadcast_conf if request.param == "shuffled" else {}):
        yield
