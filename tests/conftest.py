import os
from pathlib import Path

import pytest

from rooftally.session import session_builder
from tests import samples
from tests.support import CLUSTER_SIZED_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("rooftally tests")
        .master("local[*]")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cluster_sized(spark):
    for key, value in CLUSTER_SIZED_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in CLUSTER_SIZED_CONF:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "cluster_sized"])
def either_size(request):
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "cluster_sized":
        request.getfixturevalue("cluster_sized")


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory with a bundle but no listings or requests."""
    tables = {
        name: table if name.startswith("bundle") else table.slice(0, 0)
        for name, table in samples.make_edge_case_tables().items()
    }
    return samples.write_tables(tmp_path_factory.mktemp("empty"), tables)
