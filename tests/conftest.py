import os
from pathlib import Path

import pytest

from relist.session import build_session
from tests.support import made_up


def pytest_addoption(parser):
    parser.addoption(
        "--tables", action="append", help="tables to check the queries' results on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry a failed task once to mimic a cluster.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Jobs on tiny inputs finish before the optimising JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with an unusual one.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("relist tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_rows(seed=7)
    )


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes rows to a directory of tables. Omitted tables are empty."""
    return lambda **rows_by_table: made_up.write_tables(
        tmp_path / "tables", **rows_by_table
    )
