import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tagloom.settings import BROADCAST_BYTES, ROWS_PER_TASK, SESSION_DEFAULTS
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_DEFAULTS)
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", "8")
        # These settings only reduce overhead for many short queries: JIT compilation, checksum files and plan strings.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # This time zone has a DST transition in the middle of the sample log, which must not affect results.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> Path:
    """Return a directory with a small edge-case dataset for every input table."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture
def as_on_a_cluster(spark):
    """Lower size thresholds so small tables exercise the large-scale code paths: salted joins and partitioned graphs."""
    overrides = {
        ROWS_PER_TASK: "150",
        BROADCAST_BYTES: "0",
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    }
    with settings(spark, overrides):
        yield
