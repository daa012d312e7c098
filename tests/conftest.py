import os
import tempfile

import pytest

from fleetlake.session import build_session


def data_dir() -> str:
    """Folder holding the landed-table scales (sf0.001, sf0.01, sf0.1)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
            # A zone far from UTC: date and hour must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlake-test-"))
    yield session
    session.stop()
