"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from gapsignals.operators import skew
from gapsignals.session import build_session
from tests.market import write_edge_case_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone no query uses, to expose any session time zone dependency."""
    spark_conf = {
        "spark.driver.memory": "4g",
        # On small tables, compilation takes longer than execution. These two settings speed it up.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        # Hadoop spawns a process for each local file and its checksum. These two reduce the overhead.
        "spark.driver.defaultJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return the directory of the realistic sample dataset."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small dataset skewed to one symbol, with frequent data quality issues of every kind."""
    return write_edge_case_market(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="class")
def large_scale():
    """Lower the thresholds so small tables trigger hot-symbol splitting and are rarely broadcast."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(skew, "MIN_HOT_ROWS", 50)
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 2)
        yield
