"""Shared Spark session and dataset fixtures."""

import os
import uuid

import pytest
from pyspark.sql import SparkSession

from tests.odd_dataset import generate_edge_case_tables, generate_sparse_tables
from tests.support import to_multiset, write_dataset
from viewtide.sources.landing import LandingFolder
from viewtide.streaming.runner import StreamRun


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a time zone far from UTC that retries failed tasks once, to mimic a cluster."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*,2]")
        .appName("viewtide tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # On data this small, repeated codegen and call-site capture would otherwise dominate the runtime.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.default.parallelism", "2")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty("derby.system.home", str(base_dir))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def sparse_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("sparse"), **generate_sparse_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def result(spark, tmp_path):
    """Return a helper that runs a plan on the given tables and collects the output rows as a multiset."""
    return lambda plan, **tables: to_multiset(
        plan(spark, write_dataset(tmp_path, **tables))
    )


@pytest.fixture
def landing(tmp_path):
    return LandingFolder(str(tmp_path / "landing"))


@pytest.fixture
def run(tmp_path):
    """Return a StreamRun that makes a job process all new data since the last checkpoint and then stop."""
    return StreamRun(str(tmp_path / "checkpoint"), until_drained=True)


@pytest.fixture(params=["sample", "odd", "sparse", "empty"])
def any_dir(request):
    """Parametrize a test over all dataset directories."""
    return request.getfixturevalue(f"{request.param}_dir")
