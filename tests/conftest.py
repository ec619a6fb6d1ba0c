"""Spark session and data folder fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from macadam.session import create_session

pytest.register_assert_rewrite("tests.support")

# Tests run thousands of tiny stages, so these settings favour startup time over throughput.
SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = create_session("macadam-tests", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def fine_spark(spark) -> SparkSession:
    """Return a session with tiny cell and block sizes, so small graphs exercise the multi-pass code paths.

    The session time zone is far from UTC to verify that results are independent of it.
    """
    session = spark.newSession()
    session.conf.set("spark.macadam.cellVertices", "40")
    session.conf.set("spark.macadam.blockRows", "96")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
