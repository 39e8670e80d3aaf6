"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from stepwell import build_session
from stepwell.storage.scratch import CHECKPOINT_DIR_KEY
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a DST time zone, which must not affect results."""
    session = build_session(
        "stepwell-tests",
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "20",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def tables_root():
    """Return the root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(tables_root):
    return str(tables_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample_tables", "odd_tables"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case table directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as large ones do."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
