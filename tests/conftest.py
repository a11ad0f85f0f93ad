import os
from functools import partial

import pytest

from lateline.session import build_session
from tests.support.builders import write_tables
from tests.support.messy import write_messy_tables
from tests.support.settings import LARGE_DATA_SETTINGS, changed_settings


@pytest.fixture(scope="session")
def spark():
    small_data_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("lateline-tests", "local[*,2]", small_data_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """A data folder with about 70,000 updates."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    """A data folder with about 7,000 updates."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    """A small data folder with ties, nulls, duplicates and extreme values."""
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """A data folder whose tables have no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """A context manager that temporarily overrides session settings."""
    return partial(changed_settings, spark)


@pytest.fixture
def as_if_large(settings):
    """Force the query plans used for large inputs."""
    with settings(LARGE_DATA_SETTINGS):
        yield
