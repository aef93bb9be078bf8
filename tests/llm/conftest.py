import duckdb
import pytest

from tractmark.llm.tables import Workspace


@pytest.fixture(scope="session")
def duck(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "labels", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


@pytest.fixture
def workspace(spark):
    with Workspace(spark) as ws:
        yield ws
