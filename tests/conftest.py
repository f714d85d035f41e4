"""Shared pytest fixtures for the Spark session and input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import build_edge_case_tables, write_tables
from tests.support import MEDIUM_DATA_DIR, in_small_pieces
from volspark.cli import jobs
from volspark.runtime import build_session

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
    " -XX:+UseParallelGC -Xmn768m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            # With thousands of tiny jobs, JVM startup time matters more than peak throughput.
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def small_pieces(spark):
    with in_small_pieces(spark):
        yield


@pytest.fixture(scope="session")
def run_selected_jobs(spark):
    """Return a function that concurrently runs the jobs needed by the requesting fixture's tests.

    Each test selects a job through its ``name`` parameter. The job's future returns its DataFrame
    and collected rows, or re-raises its error in the corresponding test.
    """

    def run_job(name: str, data_dir: str) -> tuple:
        result_df = jobs()[name](spark, data_dir)
        return result_df, result_df.toArrow()

    def run_all(request, data_dir: str) -> dict:
        selected_tests = [
            test
            for test in request.session.items
            if request.fixturename in test.fixturenames
        ]
        with ThreadPoolExecutor(6) as pool:
            job_names = [test.callspec.params["name"] for test in selected_tests]
            return {name: pool.submit(run_job, name, data_dir) for name in job_names}

    return run_all


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    """Parametrize a test over the sample and edge-case data directories."""
    return MEDIUM_DATA_DIR if request.param == "sample" else awkward_dir
