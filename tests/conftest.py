"""Shared fixtures for the Spark session and sample data."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from joulecast.session import SESSION_SETTINGS

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with a DST transition during the sample period."""
    settings = SESSION_SETTINGS | {
        "spark.ui.showConsoleProgress": "false",
        # One test sums its stage metrics, and by default Spark retains only 1,000 stages.
        "spark.ui.retainedStages": "10000",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = (
        SparkSession.builder.master("local[6,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample data, which comes in several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    """Return the sample data directory for comparisons; ``TEST_DATA_SCALE`` overrides the scale."""
    return str(data_root / os.environ.get("TEST_DATA_SCALE", "sf0.01"))


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    """Return the directory of the smallest sample dataset."""
    return str(data_root / "sf0.001")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the rest of the test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="module")
def started(request, start):
    """Yield a future for each analysis that the module's selected tests need.

    The analyses run through the module's ``start`` fixture in a thread pool, because small Spark
    jobs spend most of their time waiting.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    analyses = [
        mark.kwargs["of"] for item in tests for mark in item.iter_markers("result")
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        analysis: pool.submit(start, analysis) for analysis in dict.fromkeys(analyses)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started):
    """Return the result of the analysis given in the test's ``result(of=...)`` marker."""
    return started[request.node.get_closest_marker("result").kwargs["of"]].result()
