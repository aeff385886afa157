"""Shared fixtures for the local SparkSession and the test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from auditloom.session import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS
from tests import awkward_site
from tests.builders import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session tuned for many small jobs, in a time zone that exposes UTC assumptions."""
    work_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        f"-Dderby.stream.error.file={work_dir}/derby.log"
    )
    spark_conf = {
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.driver.extraJavaOptions": java_options,
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start Spark outside the repo so Python workers cannot import the library, as on a cluster.
    with chdir(work_dir):
        session = (
            SparkSession.builder.master("local[4]").config(map=spark_conf).getOrCreate()
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Set Spark configs for one test. Teardown unsets them, so use only otherwise unset keys."""
    changed_keys = []

    def set_conf(key: str, value: object) -> None:
        changed_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def tiny_slices(configure: Callable[[str, object], None]) -> None:
    """Lower the skew threshold so that a key with only a few rows counts as a hot key."""
    configure(MIN_SLICE_ROWS, 2)


@pytest.fixture
def no_broadcasts(configure: Callable[[str, object], None], tiny_slices: None) -> None:
    """Force the code paths for data that is too large to broadcast."""
    configure(MAX_BROADCAST_BYTES, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="class")
def side_by_side(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Callable[..., dict]:
    """Run a check concurrently for the job ``name`` of every selected test in the class.

    Query planning dominates runtime on small data, so several jobs can run in the time of one.
    """
    tests = [test for test in request.session.items if test.parent is request.node]

    def run_checks(
        check: Callable[[SparkSession, str], object], settings: dict
    ) -> dict[str, Future]:
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        with ThreadPoolExecutor(4) as pool:
            job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
            return {name: pool.submit(check, session, name) for name in job_names}

    return run_checks


@pytest.fixture(scope="session")
def small_site() -> str:
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def site() -> str:
    """Return the path to a sample dataset large enough for every job to produce rows."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case dataset from :mod:`tests.awkward_site` and return its path."""
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_site.tables()
    )


@pytest.fixture(params=["site", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
