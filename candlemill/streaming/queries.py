"""Replay a data directory's tables through the streaming jobs, restarting each job midway."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.session import build_isolated_session
from candlemill.sinks.parquet import StateTable, create_working_copy
from candlemill.sources.tables import Tables
from candlemill.storage import unique_shared_path
from candlemill.streaming.bars import (
    CleanBarsTable,
    build_clean_bars_writer,
    build_snapshot_writer,
)
from candlemill.streaming.landing import replay
from candlemill.streaming.monitors import (
    ALERT_INPUT_COLUMNS,
    FETCH_HEALTH_SCHEMA,
    HEALTH_MONITOR_CONFIG,
    build_correction_alert_writer,
    build_fetch_health_writer,
    read_alerts,
)
from candlemill.streaming.signals import build_signal_writer, open_signal_table

_CORPORATE_ACTION_COLUMNS = ("dividends", "stock_splits")


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshots into a copy of the stored history and return the result."""
    tables = Tables(spark, data_dir)
    history = create_working_copy(tables.stock_daily)
    backup_dir = unique_shared_path(spark, "backup")
    replay(
        tables.feed_bars.drop(*_CORPORATE_ACTION_COLUMNS),
        "snapshot_id",
        lambda feed_df: build_snapshot_writer(feed_df, tables, history, backup_dir),
    )
    return history.read()


def stream_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return the first valid bar per key."""
    table = CleanBarsTable(spark, unique_shared_path(spark, "clean-bars"))
    archive_df = Tables(spark, data_dir).feed_bars.drop(*_CORPORATE_ACTION_COLUMNS)
    replay(
        archive_df,
        "ingest_seq",
        lambda feed_df: build_clean_bars_writer(feed_df, table),
    )
    return table.read()


def stream_live_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw bars and return each symbol's latest moving averages and signal."""
    table = open_signal_table(spark, unique_shared_path(spark, "live-signals"))
    archive_df = Tables(spark, data_dir).raw_bars.drop(
        "bar_open", "bar_high", "bar_low"
    )
    replay(archive_df, "ingest_seq", lambda raw_df: build_signal_writer(raw_df, table))
    return table.read().drop("recent_bars")


def stream_correction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return alerts for closes that differ from the stored ones by over 1%."""
    tables = Tables(spark, data_dir)
    alerts_dir = unique_shared_path(spark, "alerts")
    replay(
        tables.feed_bars.select(*ALERT_INPUT_COLUMNS),
        "ingest_seq",
        lambda feed_df: build_correction_alert_writer(
            feed_df, tables.stock_daily, alerts_dir
        ),
    )
    return read_alerts(spark, alerts_dir)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed responses and return fetch health metrics per five-minute window."""
    table = StateTable(
        spark, unique_shared_path(spark, "fetch-health"), FETCH_HEALTH_SCHEMA
    )
    archive_df = Tables(
        build_isolated_session(spark, HEALTH_MONITOR_CONFIG), data_dir
    ).feed_responses
    replay(
        archive_df,
        "response_id",
        lambda responses_df: build_fetch_health_writer(responses_df, table),
    )
    return table.read()
