import os

import pytest

from cohortrisk.session import start_session
from cohortrisk.sources import buckets
from tests.builders import make_messy_tables, write_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("local[*]", spark_conf)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark configuration for the duration of one test."""
    previous_values = []

    def set_conf(name: str, value: str) -> None:
        previous_values.append((name, spark.conf.get(name, None)))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(previous_values):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def small_buckets(configure):
    """Lower the bucket size so that tables of a few hundred rows span several buckets."""
    configure(buckets.ROWS_PER_BUCKET_SETTING, "60")


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast joins and partition coalescing to get the plans of large inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def _test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_messy_tables())


@pytest.fixture(scope="session")
def populous_data(tmp_path_factory) -> str:
    """Write messy tables that yield over a thousand training rows, for statistical checks."""
    return write_tables(
        tmp_path_factory.mktemp("populous"), make_messy_tables(n_people=7000)
    )


@pytest.fixture(scope="session", params=["populous_data", "medium_data"])
def sizeable_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
