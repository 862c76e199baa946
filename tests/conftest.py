import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from carefold import create_session
from carefold.operators.skew import HOT_GROUP_ROWS
from carefold.sources.locations import Location
from tests.awkward import generate_edge_case_extracts
from tests.building import write_extracts
from tests.clinic import CLINIC


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession with a low hot-key threshold and a time zone far from UTC."""
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        HOT_GROUP_ROWS: "8",
    }
    session = create_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Realistic extracts with a few data quality issues."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Small edge-case extracts with frequent nulls, ties, hot keys and rule violations."""
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_extracts(), parts=3
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Extracts with no rows."""
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def clinic(spark, tmp_path_factory):
    """Minimal extracts that pass every validation rule."""
    return write_extracts(tmp_path_factory.mktemp("clinic"), CLINIC)


@pytest.fixture
def setting(spark):
    """Override Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_at():
    """Inject a failure just before or after a job publishes to a path with the given suffix."""
    original_publish = Location.publish

    @contextmanager
    def inject_failure(path_suffix, after_writing=False):
        def publish_or_fail(location, *args, **kwargs):
            should_fail = location.path.endswith(path_suffix)
            if after_writing or not should_fail:
                original_publish(location, *args, **kwargs)
            if should_fail:
                raise RuntimeError("stopped by the test")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Location, "publish", publish_or_fail)
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return inject_failure
