import os

import pytest

from fitgauge.session import build_session
from tests import made_up

SYNTHETIC = "made-up"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=SYNTHETIC,
        help="run the model jobs on this folder of TEST_DATA_DIR instead of the made-up tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables_named(tmp_path_factory):
    """The folder of the made-up tables, or of a set of tables in TEST_DATA_DIR."""
    synthetic_dir = made_up.write_tables(tmp_path_factory.mktemp("tables"))

    def resolve_data_dir(name):
        if name == SYNTHETIC:
            return synthetic_dir
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR is not set")
        return os.path.join(os.environ["TEST_DATA_DIR"], name)

    return resolve_data_dir


@pytest.fixture(scope="session")
def data_dir(request, tables_named):
    return tables_named(request.config.getoption("--tables", SYNTHETIC))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_coalescing(configure):
    """Disable AQE shuffle partition coalescing to simulate a large table."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def count_calls(monkeypatch):
    """Spy on a function or method, recording each call's arguments in the returned list."""

    def spy_on(target, name):
        calls, original = [], getattr(target, name)

        def record_call(*args):
            calls.append(args)
            return original(*args)

        monkeypatch.setattr(target, name, record_call)
        return calls

    return spy_on
