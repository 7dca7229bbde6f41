"""Shared test fixtures."""

import os
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import settings

from deedmill.session import build_session
from deedmill.sources.partitioned import PartitionedTable
from tests.support import concurrency
from tests.support.odd_tables import write_edge_case_tables

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


def pytest_configure(config):
    config.pluginmanager.register(concurrency)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # On inputs this small, JIT compilation and class loading cost more than the jobs do.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "Asia/Jerusalem",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a data folder of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a data folder of small edge-case tables with mostly dirty data."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Simulate large-data query plans by disabling broadcasts and shuffle partition coalescing."""
    for key, value in concurrency.LARGE_DATA_SETTINGS.items():
        configure(key, value)


@pytest.fixture
def watch(monkeypatch):
    """Record the partitions scanned by each store read, and those with added or removed files."""

    @contextmanager
    def track_partitions(folder):
        def spy_read(*args):
            df = original_read(*args)
            access_log.reads.append(
                {Path(file).parent.name for file in df.inputFiles()}
            )
            return df

        original_read = PartitionedTable.read
        access_log = SimpleNamespace(reads=[])
        files_before = set(folder.rglob("*.parquet"))
        with monkeypatch.context() as patch:
            patch.setattr(PartitionedTable, "read", spy_read)
            yield access_log
        access_log.written = {
            file.parent.name for file in files_before ^ set(folder.rglob("*.parquet"))
        }

    return track_partitions
