"""Shared fixtures: a local Spark session and the sample data directory."""

import os

import pytest

from docintake.session import get_session

pytest.register_assert_rewrite("tests.support.comparing")

_DEFAULT_SCALE_FACTOR = "sf0.01"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=_DEFAULT_SCALE_FACTOR,
        help="the subfolder of $TEST_DATA_DIR that jobs are run on",
    )


@pytest.fixture(scope="session")
def sample_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"],
        request.config.getoption("--tables", _DEFAULT_SCALE_FACTOR),
    )


@pytest.fixture(scope="session")
def data_dir(sample_dir):
    """Return the input directory for end-to-end job tests. Some modules add their own tables."""
    return sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Allow one retry per task, since tasks are also retried on a cluster.
    session = get_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def with_settings(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = spark.conf.getAll
    overridden_keys = set()

    def override_settings(settings):
        overridden_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield override_settings
    for key in overridden_keys:
        if key in original_settings:
            spark.conf.set(key, original_settings[key])
        else:
            spark.conf.unset(key)
