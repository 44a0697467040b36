"""Streaming monitors for fetch health and close price mismatches between the feed and history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import TimestampType

from candlemill.frames import create_local_dataframe
from candlemill.operators.clean import feed_to_bars, filter_priced_bars
from candlemill.operators.keys import DateSpan
from candlemill.schemas import DATE, DOUBLE, KEY, LONG, TEXT, schema_of
from candlemill.settings import DEFAULTS, Settings
from candlemill.sinks.files import write_stage
from candlemill.sinks.parquet import StateTable
from candlemill.sources.responses import delivered_bar_count
from candlemill.storage import COMPLETE_MARKER, VersionedFolder, glob_paths

ALERT_INPUT_COLUMNS = ("ingest_seq", "snapshot_id", "ticker", "bar_date", "bar_close")

ALERTS_SCHEMA = schema_of(
    ingest_seq=LONG,
    snapshot_id=LONG,
    symbol=TEXT,
    trade_date=DATE,
    feed_close=DOUBLE,
    stored_close=DOUBLE,
)

FETCH_HEALTH_SCHEMA = schema_of(
    window_start=TimestampType(),
    attempts=LONG,
    failed=LONG,
    empty_answers=LONG,
    bars_received=LONG,
    error_rate=DOUBLE,
)

# Spark config for starting the health monitor. Its state is only a few hundred rows, but it would
# otherwise get one state store per shuffle partition of a session sized for the bar tables.
HEALTH_MONITOR_CONFIG = {"spark.sql.shuffle.partitions": "4"}


def find_price_mismatches(
    feed_df: DataFrame,
    stored_df: DataFrame,
    tolerance_pct: float = 1,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return feed rows whose close differs from the stored one by over ``tolerance_pct`` percent."""
    feed_closes_df = filter_priced_bars(
        feed_to_bars(feed_df, settings.ticker_suffix)
    ).select("ingest_seq", "snapshot_id", *KEY, col("close_price").alias("feed_close"))
    stored_closes_df = filter_priced_bars(stored_df).select(
        *KEY, col("close_price").alias("stored_close")
    )
    abs_diff = F.abs(col("feed_close") - col("stored_close"))
    return (
        feed_closes_df.join(stored_closes_df, list(KEY))
        .filter(100 * abs_diff > tolerance_pct * col("stored_close"))
        .select(*ALERTS_SCHEMA.names)
    )


def build_correction_alert_writer(
    feed_df: DataFrame,
    stored_df: DataFrame,
    alerts_dir: str,
    tolerance_pct: float = 1,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Build a writer that appends :func:`find_price_mismatches` results to a Parquet table.

    A plain stream-static join would shuffle the full history for every micro-batch. This writer
    reads only the micro-batch's date range and relies on adaptive query execution to split skewed
    keys. Writes are idempotent: each micro-batch has its own directory, skipped once committed.
    """

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{alerts_dir}/micro_batch={batch_id}"
        if VersionedFolder(batch_df.sparkSession, batch_dir).current_folder() is None:
            in_range_df = stored_df.filter(DateSpan.of_feed(batch_df).holds_date())
            write_stage(
                find_price_mismatches(batch_df, in_range_df, tolerance_pct, settings),
                batch_dir,
            )

    return feed_df.select(*ALERT_INPUT_COLUMNS).writeStream.foreachBatch(write_alerts)


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """Read the alerts committed so far by :func:`build_correction_alert_writer`."""
    markers = glob_paths(
        spark, f"{alerts_dir}/micro_batch=*/version=*/{COMPLETE_MARKER}"
    )
    if not markers:
        return create_local_dataframe(spark, [], ALERTS_SCHEMA)
    return spark.read.schema(ALERTS_SCHEMA).parquet(
        *(path.rpartition("/")[0] for path in markers)
    )


def fetch_health(
    responses_df: DataFrame, window_duration: str = "5 minutes"
) -> DataFrame:
    """Count attempts, errors, empty responses and bars per tumbling window of request time."""
    is_failed = col("error_text").isNotNull()
    return (
        responses_df.groupBy(window("requested_at", window_duration))
        .agg(
            count("*").alias("attempts"),
            count_if(is_failed).alias("failed"),
            count_if(~is_failed & (delivered_bar_count() == 0)).alias("empty_answers"),
            F.sum(delivered_bar_count()).alias("bars_received"),
        )
        .withColumns(
            {
                "window_start": col("window.start"),
                "error_rate": col("failed") / col("attempts"),
            }
        )
        .select(*FETCH_HEALTH_SCHEMA.names)
    )


def build_fetch_health_writer(
    responses_df: DataFrame, table: StateTable
) -> DataStreamWriter:
    """Build a writer that overwrites ``table`` with the latest :func:`fetch_health` metrics.

    All windows stay in the state store (at most 288 rows per day), so a late-arriving attempt is
    still counted in its event-time window.
    """
    writer = fetch_health(responses_df).writeStream.outputMode("complete")
    return writer.foreachBatch(lambda batch_df, _batch_id: table.replace(batch_df))
