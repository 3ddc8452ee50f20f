"""Fixtures shared by all tests."""

import os
from contextlib import contextmanager

import pytest

from swipelake.session import build_session
from swipelake.workspace import Workspace
from tests.awkward import generate_edge_case_feeds
from tests.samples import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST to expose any dependence on the session zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Skipping checksum files halves the number of small files that the tests write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_archive():
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_archive():
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_feeds()
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_archive", "awkward_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def workspace(spark):
    with Workspace(spark, "test") as temp_workspace:
        yield temp_workspace


@pytest.fixture
def stored_steps(monkeypatch):
    """Return a list that records every DataFrame passed to ``Workspace.store`` during the test."""
    stored_dfs, original_store = [], Workspace.store

    def record_and_store(workspace, rows):
        stored_dfs.append(rows)
        return original_store(workspace, rows)

    monkeypatch.setattr(Workspace, "store", record_and_store)
    return stored_dfs


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the session configuration."""

    @contextmanager
    def override_conf(settings):
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf
