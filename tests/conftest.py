import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_datasets
from tests.rows import LandingZone
from tests.work import event_log_settings
from tillflow.session import build_session
from tillflow.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        os.cpu_count(),
        {
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.driver.memory": "6g",
            **event_log_settings(tmp_path_factory.mktemp("events")),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            # Results must not depend on the session time zone: use a DST zone that is neither UTC nor the restaurant's.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def inbox(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "inbox")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> Path:
    """Write each edge-case dataset as two files and return the root directory."""
    landing_zone = LandingZone(spark, tmp_path_factory.mktemp("awkward"))
    for name, rows in generate_edge_case_datasets().items():
        landing_zone.deliver(name, rows[::2])
        landing_zone.deliver(name, rows[1::2])
    return landing_zone.path


@pytest.fixture(scope="session", params=["awkward", "sf0.01"])
def data_dir(request, data_root) -> Path:
    """Parametrize a test over the edge-case data and the realistic sf0.01 data."""
    return (
        request.getfixturevalue("awkward_dir")
        if request.param == "awkward"
        else data_root / request.param
    )
