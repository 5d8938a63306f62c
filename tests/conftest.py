import os

import pytest

from shelfrank.operators import search
from shelfrank.schemas import SOURCE_TABLES
from shelfrank.session import build_session
from shelfrank.sources.scratch import scratch_scope
from shelfrank.sources.warehouse import Warehouse
from tests.support import create_df

STRESS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def data_dir():
    """Return the source table directory for the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the source tables in sf0.001",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a source table from tuples. Missing trailing values are null."""
    return lambda name, rows: create_df(spark, SOURCE_TABLES[name], rows)


@pytest.fixture
def target(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
