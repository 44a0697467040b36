"""Tests that jobs interrupted mid-write recover on rerun without manual intervention."""

import itertools
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from candlemill import RunFailed, Tables, run_daily, storage
from candlemill.plans import archive, staged
from candlemill.plans import expected_sql as plans_sql
from candlemill.schemas import FEED_BARS
from candlemill.sinks.files import read_csv
from candlemill.streaming import expected_sql as streaming_sql
from candlemill.streaming.bars import build_snapshot_writer
from candlemill.streaming.landing import write_landing, read_landing, start
from candlemill.streaming.monitors import build_correction_alert_writer, read_alerts
from tests.builders import get_file_mtimes
from tests.compare import assert_same_rows, run_sql


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@pytest.fixture
def tables(spark, rough_dir):
    return Tables(spark, rough_dir)


@pytest.fixture
def run_through_stops(monkeypatch):
    """Return a runner that retries a job until it succeeds. Each folder's first write crashes
    midway and its second just before the commit marker. Each crash clears the in-memory state.
    """
    original_mark, crashed_folders = storage.mark, []

    def crash_or_mark(spark, folder):
        version = folder.rpartition("=")[2]
        if version not in ("1", "2"):
            return original_mark(spark, folder)
        if version == "1":
            for file in get_file_mtimes(folder):
                file.write_bytes(file.read_bytes()[:9])
        crashed_folders.append(folder)
        monkeypatch.setattr(storage, "_own_folders", set())
        raise SimulatedCrash

    def run_with_retries(job):
        for _ in range(5):
            with suppress(SimulatedCrash, RunFailed, StreamingQueryException):
                job()
                assert crashed_folders
                return
        pytest.fail("the job never recovered")

    monkeypatch.setattr(storage, "mark", crash_or_mark)
    return run_with_retries


@pytest.fixture
def stream_through_stops(spark, tables, run_through_stops, tmp_path):
    def run_stream(build_writer):
        write_landing(tables.feed_bars, f"{tmp_path}/landing")
        feed_df = read_landing(spark, f"{tmp_path}/landing", FEED_BARS)
        run_through_stops(
            lambda: start(
                build_writer(feed_df), f"{tmp_path}/progress"
            ).awaitTermination()
        )

    return run_stream


def test_daily_job_recovers_from_crashes(
    spark, tables, history, backup_dir, run_through_stops
):
    history.append(tables.stock_daily)
    inputs = (
        tables.feed_bars,
        tables.feed_snapshots,
        tables.universe,
        history,
        backup_dir,
    )
    run_through_stops(lambda: run_daily(*inputs, skipped_dir=f"{backup_dir}-skipped"))
    assert_same_rows(
        history.read(), run_sql(plans_sql.HISTORY_AFTER_DAILY_RUN, tables.data_dir)
    )
    assert read_csv(spark, backup_dir).collect()


def test_staged_tasks_recover_from_crashes(
    spark, tables, history, backup_dir, run_through_stops, tmp_path
):
    history.append(tables.stock_daily)
    inputs = tables.feed_bars, tables.feed_snapshots, tables.universe
    raw_dir = f"{tmp_path}/raw"
    processed_dir = f"{tmp_path}/processed"
    run_through_stops(lambda: staged.extract_task(*inputs, raw_dir))
    run_through_stops(lambda: staged.transform_task(spark, raw_dir, processed_dir))
    run_through_stops(
        lambda: staged.load_task(spark, processed_dir, history, backup_dir)
    )
    assert_same_rows(
        history.read(), run_sql(plans_sql.HISTORY_AFTER_DAILY_RUN, tables.data_dir)
    )


def test_snapshot_stream_recovers_from_crashes(
    tables, history, backup_dir, stream_through_stops
):
    history.append(tables.stock_daily)
    stream_through_stops(
        lambda df: build_snapshot_writer(df, tables, history, backup_dir)
    )
    expected = run_sql(streaming_sql.HISTORY_AFTER_ALL_SNAPSHOTS, tables.data_dir)
    assert_same_rows(history.read(), expected)


def test_alert_stream_recovers_from_crashes(
    spark, tables, stream_through_stops, tmp_path
):
    alerts_dir = f"{tmp_path}/alerts"
    stream_through_stops(
        lambda df: build_correction_alert_writer(df, tables.stock_daily, alerts_dir)
    )
    expected = run_sql(streaming_sql.CORRECTION_ALERTS, tables.data_dir)
    assert_same_rows(read_alerts(spark, alerts_dir), expected)


def test_interrupted_snapshot_resumes_after_newer_one_lands(
    spark, tables, tmp_path, monkeypatch
):
    original_append = archive._append
    call_counter = itertools.count()

    def crash_on_first_bars_append(target, table, df):
        if table != "feed_bars" or next(call_counter):
            return original_append(target, table, df)
        original_append(target, table, df.filter("ingest_seq % 3 = 1"))
        raise SimulatedCrash

    monkeypatch.setattr(archive, "_append", crash_on_first_bars_append)
    target = Tables(spark, str(tmp_path))
    first_df = tables.feed_responses
    second_df = first_df.withColumn(
        "requested_at", expr("requested_at + INTERVAL 1 HOUR")
    )
    with pytest.raises(SimulatedCrash):
        archive.land_snapshot(first_df, target)
    row_count = archive.land_snapshot(second_df, target).rows_landed
    assert [row.snapshot_id for row in target.feed_snapshots.collect()] == [2]
    assert archive.land_snapshot(first_df, target) == archive.LandingResult(
        1, row_count
    )
    assert archive.land_snapshot(first_df, target) == archive.LandingResult()
    landed_rows = sorted(
        map(tuple, target.feed_bars.select("ingest_seq", "snapshot_id").collect())
    )
    assert landed_rows == [(i + 1, i // row_count + 1) for i in range(2 * row_count)]
