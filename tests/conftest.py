import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from forecourt.session import build_session
from tests.support import as_on_a_cluster, write_tables
from tests.tangled import generate_dirty_tables

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # The suite runs thousands of tiny queries, all too short to benefit from the C2 JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session("local[*]", SETTINGS)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tangled"), **generate_dirty_tables(seed=7)
    )


@pytest.fixture
def cluster(spark) -> Iterator[None]:
    with as_on_a_cluster(spark):
        yield
