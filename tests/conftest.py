import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shopstrata.session import build_session
from shopstrata.sinks.files import Folder
from tests.inbox import Inbox
from tests.made_up_shop import write_synthetic_shop

# The tests run many short jobs, so tune the JVM for fast warm-up and process launches.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC "
    "-Djdk.lang.Process.launchMechanism=vfork "
    "-Dderby.stream.error.method=java.io.OutputStream.nullOutputStream"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        # Use an unusual UTC offset, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task, so failed tasks are retried as on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def inbox(folder: Folder) -> Inbox:
    return Inbox(folder)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the medium-sized sample dataset (sf0.01)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def shop_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the synthetic shop dataset and return its directory."""
    data_dir = tmp_path_factory.mktemp("shop")
    write_synthetic_shop(data_dir)
    return str(data_dir)
