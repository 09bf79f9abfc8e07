"""Shared pytest fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.odd_rows import copy_with_edge_cases
from topicshelf.operators import ranking
from topicshelf.session import build_session

# Each Hypothesis example runs a Spark job, so use a few examples with many values each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            # Use a large UTC offset so that tests catch time-zone-dependent results.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the unmodified sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def data_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a temporary directory containing the sample tables plus edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    copy_with_edge_cases(Path(sample_dir), tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="module")
def running_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[Callable, Future]]:
    """Run the queries for a module's selected tests concurrently, since each uses few cores."""
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    queries = [
        item.callspec.params["result"]
        for item in module_tests
        if "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(lambda q: q(spark, data_dir).toArrow(), query)
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    request: pytest.FixtureRequest, running_queries: dict[Callable, Future]
) -> pa.Table:
    """Return the result of running the query in ``request.param`` against ``data_dir``."""
    return running_queries[request.param].result()


@pytest.fixture
def distributed(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force small inputs through the distributed code paths used for large inputs."""
    monkeypatch.setattr(ranking, "MAX_ROWS_IN_ONE_TASK", 0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
