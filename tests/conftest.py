from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests import samples
from tests.support import write_tables
from tillwise.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "tillwise-tests",
        {
            # Retry failed tasks once to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data sets sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write a dataset in which all tables are empty except those of the saved model."""
    tables = dict.fromkeys(samples.make_edge_case_tables(), ()) | samples.MODEL_TABLES
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that simulates a job crash when ``owner.name`` is called and asserts that it occurs."""

    @contextmanager
    def inject_failure(
        owner, name: str, when=lambda *args, **kwargs: True, after: bool = False
    ):
        original = getattr(owner, name)

        def failing_wrapper(*args, **kwargs):
            if not when(*args, **kwargs):
                return original(*args, **kwargs)
            if after:
                original(*args, **kwargs)
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(owner, name, failing_wrapper)
            yield

    return inject_failure
