from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.odd_shop import write_edge_case_dataset
from tests.support import settings
from trastienda.session import build_session
from trastienda.warehouse.store import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Allow one retry per task, as would be needed after an executor loss.
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "10",
            # Results must not depend on the session time zone, so use one far from UTC.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd_shop"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast and partition coalescing so small inputs get large-input plans."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
