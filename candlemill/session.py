"""Spark session helpers. The CLI builds its own session; library functions use the caller's."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource settings come from ``spark-submit``."""
    options = {**_CONFIG, **(config or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def build_isolated_session(
    spark: SparkSession, config: Mapping[str, str]
) -> SparkSession:
    """Create a session in the same application, with config isolated from the caller's session."""
    session = spark.newSession()
    for name, value in config.items():
        session.conf.set(name, value)
    return session


@contextmanager
def overridden(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_config = {name: spark.conf.get(name, None) for name in config}
    try:
        for name, value in config.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_config.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
