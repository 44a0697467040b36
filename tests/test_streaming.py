"""Tests for streaming jobs with out-of-order input and micro-batch replay after a crash."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, pmod, raise_error, xxhash64

from candlemill import Tables
from candlemill.schemas import RAW_BARS
from candlemill.sinks.parquet import StateTable
from candlemill.streaming import expected_sql, queries
from candlemill.streaming.bars import (
    CleanBarsTable,
    build_clean_bars_writer,
    build_snapshot_writer,
)
from candlemill.streaming.landing import write_landing, read_landing, start
from candlemill.streaming.monitors import (
    FETCH_HEALTH_SCHEMA,
    build_correction_alert_writer,
    build_fetch_health_writer,
    read_alerts,
)
from candlemill.streaming.signals import build_signal_writer, open_signal_table
from tests.builders import day, make_feed, get_file_mtimes, raw, values
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def tables(spark, rough_dir):
    return Tables(spark, rough_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to the landing folder and runs a streaming job on them.

    With `crash=True`, it deletes the last micro-batch's commit so that the next run replays it.
    """
    landing_dir = str(tmp_path / "landing")
    checkpoint_dir = tmp_path / "progress"

    def run_stream(df, build_writer, crash=False):
        write_landing(df, landing_dir)
        query = start(
            build_writer(read_landing(spark, landing_dir, df.schema)),
            str(checkpoint_dir),
        )
        query.awaitTermination()
        if crash:
            for commit_file in checkpoint_dir.glob(
                f"commits/*{query.lastProgress['batchId']}*"
            ):
                commit_file.unlink()

    return run_stream


def deliver_out_of_order(deliver, df, build_writer):
    bucket = pmod(xxhash64(df.columns[0]), lit(3))
    for bucket_id in range(3):
        deliver(df.filter(bucket == bucket_id), build_writer, crash=bucket_id == 1)


def test_clean_bars_do_not_depend_on_arrival_order(spark, tables, deliver, tmp_path):
    table = CleanBarsTable(spark, str(tmp_path / "clean"))
    deliver_out_of_order(
        deliver, tables.feed_bars, lambda df: build_clean_bars_writer(df, table)
    )
    assert_same_rows(
        table.read(), run_sql(expected_sql.FIRST_VALID_BARS, tables.data_dir)
    )


def test_live_signals_do_not_depend_on_arrival_order(spark, tables, deliver, tmp_path):
    table = open_signal_table(spark, str(tmp_path / "signals"))
    deliver_out_of_order(
        deliver, tables.raw_bars, lambda df: build_signal_writer(df, table)
    )
    expected = run_sql(expected_sql.LIVE_SIGNALS, tables.data_dir)
    assert_same_rows(table.read().drop("recent_bars"), expected)
    assert table.read().agg(F.max(array_size("recent_bars"))).first()[0] == 20


def count_rows_written(folder, action):
    """Run `action`, assert existing files are unchanged, and count rows in new Parquet files."""
    mtimes_before = get_file_mtimes(folder)
    action()
    mtimes_after = get_file_mtimes(folder)
    assert mtimes_before.items() <= mtimes_after.items()
    new_files = (
        path
        for path in mtimes_after.keys() - mtimes_before.keys()
        if path.suffix == ".parquet"
    )
    return sum(pq.read_metadata(path).num_rows for path in new_files)


def test_out_of_order_row_writes_only_one_row(spark, tmp_path):
    table = CleanBarsTable(spark, str(tmp_path))
    feed_df = make_feed(
        spark,
        [(1, "A.VN", 5, 7.0, 1), *((1, "A.VN", n, 1.0, 1) for n in range(-9, 99))],
    )
    table.add(feed_df.filter("ingest_seq > 0"))
    assert count_rows_written(tmp_path / "version=0", lambda: table.add(feed_df)) == 1
    assert count_rows_written(tmp_path / "version=0", lambda: table.add(feed_df)) == 0
    before_compaction = table.read().toArrow()
    table.compact()
    assert_same_rows(table.log.read(), before_compaction)
    assert values(table.read(), "close_price") == [1.0] * 14 + [7.0] + [1.0] * 93
    assert [Path(folder).name for folder in table.log.superseded_folders()] == [
        "trade_year=2025"
    ]


def test_signal_writer_upserts_only_symbols_in_micro_batch(spark, deliver, tmp_path):
    table = open_signal_table(spark, str(tmp_path / "signals"))

    def send_bars(bars):
        deliver(raw(spark, bars), lambda df: build_signal_writer(df, table))

    send_bars([(f"S{n:02}", 0, 1.0, 1) for n in range(50)])
    assert count_rows_written(table.path, lambda: send_bars([("S00", 1, 2.0, 1)])) == 1
    assert values(table.read(), "close_price") == [2.0] + [1.0] * 49


def test_health_monitor_does_not_modify_caller_session_config(
    spark, rough_dir, monkeypatch
):
    shuffle_partitions = []

    def capture_config(archive_df, *_):
        for session in (spark, archive_df.sparkSession):
            shuffle_partitions.append(session.conf.get("spark.sql.shuffle.partitions"))

    monkeypatch.setattr(queries, "replay", capture_config)
    queries.stream_fetch_health(spark, rough_dir)
    assert shuffle_partitions == ["8", "4"]


def test_alerts_are_written_exactly_once(spark, tables, deliver, tmp_path):
    alerts_dir = str(tmp_path / "alerts")
    history_df = tables.stock_daily
    deliver_out_of_order(
        deliver,
        tables.feed_bars,
        lambda df: build_correction_alert_writer(df, history_df, alerts_dir),
    )
    expected = run_sql(expected_sql.CORRECTION_ALERTS, tables.data_dir)
    assert_same_rows(read_alerts(spark, alerts_dir), expected)


def test_late_attempts_are_counted_once_in_their_event_time_window(
    spark, tables, deliver, tmp_path
):
    table = StateTable(spark, str(tmp_path / "health"), FETCH_HEALTH_SCHEMA)
    deliver_out_of_order(
        deliver, tables.feed_responses, lambda df: build_fetch_health_writer(df, table)
    )
    assert_same_rows(table.read(), run_sql(expected_sql.FETCH_HEALTH, tables.data_dir))


def test_history_does_not_depend_on_snapshot_batching(
    tables, deliver, history, backup_dir, caplog
):
    history.append(tables.stock_daily)
    for snapshot_ids in ([10], [11], [12, 13, 14, 17]):
        deliver(
            tables.feed_bars.filter(col("snapshot_id").isin(snapshot_ids)),
            lambda df: build_snapshot_writer(df, tables, history, backup_dir),
            crash=snapshot_ids == [10],
        )
    assert "rejected snapshot 11" in caplog.text
    expected = run_sql(expected_sql.HISTORY_AFTER_ALL_SNAPSHOTS, tables.data_dir)
    assert_same_rows(history.read(), expected)


def test_running_stream_recomputes_moving_averages_for_late_bar(spark, tmp_path):
    table = open_signal_table(spark, str(tmp_path / "signals"))
    landing_dir = str(tmp_path / "landing")
    write_landing(raw(spark, [("A", n, 10.0, 1) for n in (0, 1, 2, 4, 5)]), landing_dir)
    writer = build_signal_writer(read_landing(spark, landing_dir, RAW_BARS), table)
    query = start(writer, str(tmp_path / "progress"), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert values(table.read(), "trade_date", "ma5") == [(day(5), 10.0)]
        write_landing(raw(spark, [("A", 3, 20.0, 1)]), landing_dir)
        query.processAllAvailable()
        assert values(table.read(), "trade_date", "ma5") == [(day(5), 12.0)]
    finally:
        query.stop()


def test_failed_landing_write_leaves_no_visible_files(spark, tmp_path):
    failing_df = (
        raw(spark, [("A", 0, 1.0, 1)])
        .repartition(2)
        .filter(raise_error("made up").isNull())
    )
    with pytest.raises(Exception, match="made up"):
        write_landing(failing_df, str(tmp_path))
    assert all(path.name.startswith("_") for path in Path(tmp_path).iterdir())
