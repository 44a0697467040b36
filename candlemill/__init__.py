"""Candlemill: load, validate and analyse daily price bars with Spark.

:func:`run_daily` runs the daily job. Its steps are also exported for use in custom pipelines::

    batch = transform(extract(feed, snapshots, universe).raw)
    validate(batch)
    inserted = load(batch, ParquetHistory(spark, history_dir), backup_dir)
"""

import sys

from pyspark import cloudpickle

from candlemill.errors import (
    EtlError,
    ExtractError,
    LoadError,
    StorageError,
    ValidationError,
)
from candlemill.plans.daily import RunFailed, RunReport, run_daily, run_live
from candlemill.settings import Settings
from candlemill.sinks.database import DatabaseHistory
from candlemill.sinks.parquet import ParquetHistory
from candlemill.sources.live import Fetcher, FetchPolicy, LiveQuotes
from candlemill.sources.tables import Tables

__all__ = [
    "DatabaseHistory",
    "EtlError",
    "ExtractError",
    "FetchPolicy",
    "Fetcher",
    "LiveQuotes",
    "LoadError",
    "ParquetHistory",
    "RunFailed",
    "RunReport",
    "Settings",
    "StorageError",
    "Tables",
    "ValidationError",
    "run_daily",
    "run_live",
]

# Serialize the Python functions used in Spark tasks by value, so the package doesn't have to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
