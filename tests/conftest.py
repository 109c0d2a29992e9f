"""Shared fixtures for the Spark session and test data directories."""

import pytest

from daybook import build_session
from tests import awkward_books, worked_example
from tests.support import plans_as_at_scale, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_at_scale(spark):
    with plans_as_at_scale(spark):
        yield


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward_books.generate_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables, files=3)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory):
    return worked_example.write_example_exports(tmp_path_factory.mktemp("example"))
