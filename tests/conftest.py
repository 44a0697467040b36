import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from functools import cache

import pytest

from candlemill.session import build_session, overridden
from candlemill.sinks.parquet import ParquetHistory
from tests import rough_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "candlemill tests",
        {
            # Retry failed tasks once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a DST time zone far from the exchange's to expose session time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic dataset of about 100 listings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    """Return the path to a small dataset covering every edge case the schemas allow."""
    return rough_market.write(tmp_path_factory.mktemp("rough"))


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Yield a function that returns the result of a test's ``query`` on a data directory.

    A small query leaves most cores idle, so the module's selected test queries run concurrently.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(6)

    def run_query(query, input_dir):
        return query(spark, input_dir).toArrow()

    @cache
    def submit_queries(input_dir):
        return {query: pool.submit(run_query, query, input_dir) for query in queries}

    yield lambda query, input_dir: submit_queries(input_dir)[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def history(spark, tmp_path):
    """Return a Parquet history table whose path does not exist yet."""
    return ParquetHistory(spark, str(tmp_path / "history"))


@pytest.fixture
def backup_dir(tmp_path):
    return str(tmp_path / "backup")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config until the test ends."""
    with ExitStack() as stack:
        yield lambda config: stack.enter_context(overridden(spark, config))
