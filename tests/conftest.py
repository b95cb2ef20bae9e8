import os
from contextlib import contextmanager
from itertools import count

import pytest

from starforge import Source, Warehouse, start_session
from starforge.sources.scratch import release_scratch
from tests import awkward
from tests.builders import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        }
    )
    yield session
    release_scratch()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the generated source tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def lopsided_dir(spark, tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("lopsided"), **awkward.build_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_source(spark, tmp_path):
    """Return a factory that builds a `Source` from rows keyed by table name. Omitted tables are empty."""
    counter = count()
    return lambda **tables: Source(
        spark, write_source(tmp_path / f"source-{next(counter)}", **tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "the warehouse"))


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def own_shuffle_partitions(settings):
    """Restore the shuffle partition count after a test, so increases by its jobs don't leak into later tests."""
    with settings({"spark.sql.shuffle.partitions": 8}):
        yield


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so small data spans all shuffle partitions, as large data would."""
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield
