import pytest

from shelfrank.llm.kernels import batches
from shelfrank.operators import skew
from shelfrank.session import session_settings


@pytest.fixture
def small_batches(spark, monkeypatch):
    """Lower the size limits so a few hundred rows span many batches and trigger salted shuffle joins."""
    monkeypatch.setattr(batches, "SLICE_BYTES", 3000)
    monkeypatch.setattr(skew, "MIN_PIECE_ROWS", 8)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    }
    with session_settings(spark, settings):
        yield
