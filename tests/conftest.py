import os
from pathlib import Path

import pytest

from pullscribe import build_session, scratch_scope
from tests.support import SPARK_STARTUP_CONFIG


@pytest.fixture(scope="session")
def session():
    spark = build_session(
        "local[*]",
        {
            # Keep multiple partitions even for small inputs; otherwise no group would be split.
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Test timestamps span this zone's DST transition, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
            **SPARK_STARTUP_CONFIG,
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def out(tmp_path) -> str:
    """Return an empty temporary directory for a test's inputs and outputs."""
    return str(tmp_path)
