"""Tests that task retries and cache eviction do not change job results."""

import os

import pandas as pd
from pyspark import TaskContext

from candlemill import (
    Fetcher,
    FetchPolicy,
    LiveQuotes,
    ParquetHistory,
    Tables,
    run_daily,
)
from candlemill.plans import expected_sql
from tests.builders import day, universe
from tests.compare import assert_same_rows, run_sql


def fail_first_task_attempt(df):
    """Return the rows unchanged, but fail each task's first attempt after it emits all its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail_once, df.schema)


class CacheEvictingHistory(ParquetHistory):
    """History table that evicts all cached blocks between the row count and the insert."""

    def append(self, df):
        for rdd in self.spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        super().append(df)


def test_daily_job_counts_and_writes_each_row_exactly_once(
    spark, rough_dir, history, backup_dir
):
    tables = Tables(spark, rough_dir)
    history.append(tables.stock_daily)
    feed_df = fail_first_task_attempt(tables.feed_bars)
    target = CacheEvictingHistory(spark, history.path)
    report = run_daily(
        feed_df, tables.feed_snapshots, tables.universe, target, backup_dir
    )
    (expected_counts,) = run_sql(expected_sql.DAILY_RUN_COUNTS, rough_dir).to_pylist()
    assert [report.rows_extracted, report.rows_inserted] == list(
        expected_counts.values()
    )
    assert_same_rows(
        history.read(), run_sql(expected_sql.HISTORY_AFTER_DAILY_RUN, rough_dir)
    )


def test_fetch_writes_each_response_exactly_once_after_worker_crash(spark, tmp_path):
    def fetch_quotes(ticker, start, end):
        if ticker == "T7" and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return pd.DataFrame()

    universe_df = universe(spark, *(f"T{n}" for n in range(10)))
    policy = FetchPolicy(connections=2, attempts=1, pause_sec=0)
    responses_df = Fetcher(
        LiveQuotes(fetch_quotes), str(tmp_path), policy
    ).fetch_listed(universe_df, day(0))
    assert_same_rows(responses_df.select("ticker"), universe_df)
    assert responses_df.select("response_id").distinct().count() == 10
