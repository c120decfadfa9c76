import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from roofatlas.jobs import JOBS
from roofatlas.operators.lookup import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from roofatlas.operators.proximity import SITES_PER_CUBE_SETTING
from roofatlas.scratch import cleanup_scratch
from roofatlas.session import build_session
from tests import odd_rows
from tests.brute.tables import Tables
from tests.helpers import collect_rows, settings, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the jobs on this folder of TEST_DATA_DIR instead of on the odd rows",
    )
    parser.addoption("--odd-seed", type=int, default=0, help="draw other odd rows")
    parser.addoption(
        "--cramped",
        action="store_true",
        help="run all tests with the limits of the fixture `cramped`",
    )


LOW_THRESHOLD_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    ROWS_PER_TASK_SETTING: "40",
    SITES_PER_CUBE_SETTING: "6",
}


@pytest.fixture(scope="session")
def spark(request):
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use a non-UTC time zone to catch results that depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Honolulu")
    with settings(
        session, LOW_THRESHOLD_SETTINGS if request.config.getoption("--cramped") else {}
    ):
        yield session
    cleanup_scratch()
    session.stop()


@pytest.fixture
def cramped(spark):
    """Lower the thresholds so that small inputs exercise the code paths for large and skewed tables."""
    with settings(
        spark,
        {
            **LOW_THRESHOLD_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture(scope="session")
def sample_tables():
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_tables(request):
    """Return a dataset large enough for model training."""
    return Tables(
        os.path.join(
            os.environ["TEST_DATA_DIR"],
            request.config.getoption("--tables") or "sf0.01",
        )
    )


@pytest.fixture(scope="session")
def odd_tables(request, spark, tmp_path_factory):
    rows_by_table = odd_rows.generate_all_tables(request.config.getoption("--odd-seed"))
    return Tables(write_tables(tmp_path_factory.mktemp("odd"), **rows_by_table))


@pytest.fixture(scope="session")
def tables(request):
    dataset_name = request.config.getoption("--tables")
    return (
        Tables(os.path.join(os.environ["TEST_DATA_DIR"], dataset_name))
        if dataset_name
        else request.getfixturevalue("odd_tables")
    )


@pytest.fixture(scope="module")
def job_results(request, spark, job_source):
    """Map each job the module tests to a Future of its rows. Jobs run concurrently, as small ones leave cores idle."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda job: collect_rows(job(spark, job_source)), JOBS[name])
        for name in (item.callspec.params["name"] for item in module_items)
    }
    pool.shutdown(cancel_futures=True)
