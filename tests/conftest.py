import os
from pathlib import Path

import pytest

from tests.builders import write_inputs
from tests.expected import ExpectedResults
from tests.small_study import small_study_tables
from tractmark.session import build_session
from tractmark.sources.store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            # A small page size and JVM young generation keep memory usage low on tiny tables.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn500m",
            # One session runs thousands of queries, some concurrently, and Spark retains their plans.
            "spark.driver.memory": "8g",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.ui.retainedJobs": "100",
            "spark.ui.retainedStages": "100",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def expected(data_dir) -> ExpectedResults:
    return ExpectedResults(data_dir)


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("small_study"), small_study_tables())


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def store(spark, output_dir) -> TableStore:
    return TableStore(spark, output_dir)
