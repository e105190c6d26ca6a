"""Shared fixtures. ``TEST_DATA_DIR`` must name the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from dustline.session import build_session
from dustline.sources.schemas import TABLE_SCHEMAS
from tests.awkward_tables import make_edge_case_tables
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR that whole jobs run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A half-hour UTC offset and daylight saving time expose any job that depends on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("dustline tests", "local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--data-set")
    )


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def folders(data_dir, awkward_dir, tmp_path_factory):
    empty_tables_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )
    return {"sample": data_dir, "awkward": awkward_dir, "empty": empty_tables_dir}


@pytest.fixture(scope="module")
def side_by_side(spark, request):
    """Yield a helper that submits ``func(session, **params)`` for each parametrized test case in the module.

    The cases run concurrently because a single small job leaves cores idle.
    """
    cases = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(4)
    yield lambda func: {
        case.name: pool.submit(func, spark.newSession(), **case.callspec.params)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
