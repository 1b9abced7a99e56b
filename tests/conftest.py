import os
from contextlib import contextmanager

import pytest

from earshot import schemas
from earshot.session import build_session
from tests import awkward, example
from tests.support import TABLE_SCHEMAS, create_dataframe, write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("earshot tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def without_broadcasts(configured):
    """Disable automatic broadcast joins, so queries are planned as if every table were too large to broadcast."""
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def _sample_dir(scale):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture(scope="session")
def plays(spark):
    return create_dataframe(spark, example.PLAYS, schemas.PLAYS)


@pytest.fixture(scope="session")
def songs(spark):
    return create_dataframe(spark, example.SONGS, schemas.SONGS)
