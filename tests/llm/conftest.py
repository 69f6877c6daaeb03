import re
from pathlib import Path

import pytest

from tests.work import CROSS_JOINS, ExecutionMetrics
from tillflow.sources import scratch


@pytest.fixture
def corpus_dir(spark, data_root) -> Path:
    """Yield the path of a realistic corpus and assert on teardown that the test ran no cross joins."""
    metrics = ExecutionMetrics(spark)
    yield data_root / "sf0.01"
    assert not re.search(CROSS_JOINS, metrics.plans())


@pytest.fixture(autouse=True)
def small_batches(monkeypatch) -> None:
    """Lower the Arrow batch size so that small groups reach Python in multiple batches, as large ones do."""
    monkeypatch.setitem(
        scratch._MATERIALIZE_SETTINGS,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        "16384",
    )
