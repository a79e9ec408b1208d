"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import make_input_table, write_inputs
from tidecast.operators.skew import BLOCK_ROWS_SETTING
from tidecast.session import build_session
from tidecast.sources.inputs import SCHEMAS
from tidecast.sources.tables import Table
from tidecast.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.driver.memory": "4g",
        # The tests run thousands of short jobs, so the optimizing JIT compiler isn't worth its cost.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def tiny_blocks(spark):
    """Treat any key with over 40 rows as a hot key, so that small inputs exercise skew handling."""
    spark.conf.set(BLOCK_ROWS_SETTING, "40")
    yield
    spark.conf.unset(BLOCK_ROWS_SETTING)


@pytest.fixture
def no_auto_broadcast(spark):
    """Disable automatic broadcast joins, so that joins are planned as they are for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    """Return an empty workspace whose path requires URI escaping."""
    return Workspace(spark, str(tmp_path / "work space é"))


@pytest.fixture
def make_data(tmp_path):
    """Return a factory that writes a data directory from the rows given for each input table."""
    return lambda name="data", **tables: write_inputs(tmp_path / name, **tables)


@pytest.fixture
def make_input(spark):
    """Return a factory that builds an input table as a DataFrame."""
    return lambda name, rows: spark.createDataFrame(
        make_input_table(name, rows), SCHEMAS[name]
    )


@pytest.fixture
def stop_once():
    """Return a context manager that fails a job before or after its first write to a given table."""

    @contextmanager
    def inject_write_failure(table: str, after_writing: bool = False):
        original_write = Table._write

        def failing_write(self, *args, **kwargs):
            if not self.path.endswith(f"/{table}"):
                return original_write(self, *args, **kwargs)
            if after_writing:
                original_write(self, *args, **kwargs)
            raise RuntimeError("stopped by the test")

        with patch.object(Table, "_write", failing_write):
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return inject_write_failure
