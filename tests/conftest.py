import os

import pytest

from playledger.session import build_session
from playledger.sources.store import Store
from tests.awkward import generate_edge_case_data
from tests.builders import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
        # A half-hour UTC offset with daylight saving exposes any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configured(spark):
    """Return a factory for sessions with config overrides, leaving the shared session unchanged."""

    def create_session(overrides):
        session = spark.newSession()
        for name, value in overrides.items():
            session.conf.set(name, value)
        return session

    return create_session


@pytest.fixture
def lose_executor(spark):
    """Return a function that simulates losing the local executor by dropping all shuffle outputs and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def simulate_executor_loss():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    return simulate_executor_loss


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def small_archive():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_archive():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_archive(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("awkward"), generate_edge_case_data())


@pytest.fixture(scope="session")
def empty_archive(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"), {})
