"""Maintain each symbol's latest moving averages and signal from a stream of individual bars."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    collect_list,
    desc,
    element_at,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from candlemill.frames import broadcast_if_small, cached
from candlemill.functions.numbers import round_half_even
from candlemill.functions.series import ma_signal
from candlemill.operators.clean import (
    is_complete,
    deduplicate_bars,
    filter_priced_bars,
    to_bars,
)
from candlemill.operators.indicators import LONG_LENGTH, SHORT_LENGTH
from candlemill.schemas import DATE, DOUBLE, LONG, TEXT, schema_of
from candlemill.settings import DEFAULTS, Settings
from candlemill.sinks.parquet import KeyedStateTable

_RECENT_BAR_SCHEMA = schema_of(trade_date=DATE, close_price=DOUBLE, ingest_seq=LONG)

LIVE_SIGNALS_SCHEMA = schema_of(
    symbol=TEXT,
    trade_date=DATE,
    close_price=DOUBLE,
    ma5=DOUBLE,
    ma20=DOUBLE,
    signal=TEXT,
    recent_bars=ArrayType(_RECENT_BAR_SCHEMA),
)


def open_signal_table(spark: SparkSession, path: str) -> KeyedStateTable:
    """Open the ``LIVE_SIGNALS_SCHEMA`` state table at ``path``, keyed by symbol."""
    return KeyedStateTable(spark, path, LIVE_SIGNALS_SCHEMA, "symbol")


def build_signal_writer(
    raw_df: DataFrame, table: KeyedStateTable, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Build a writer that upserts signals for each micro-batch of raw bars.

    ``table`` comes from :func:`open_signal_table`. Only symbols present in the micro-batch are
    recomputed and written.
    """

    def upsert_signals(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df.select("symbol").distinct()) as symbols_df:
            if count := symbols_df.count():
                table.update(
                    update_signal_state(
                        table.read(broadcast_if_small(symbols_df, count)), batch_df
                    )
                )

    bars_df = filter_priced_bars(to_bars(raw_df, settings.exchange_zone)).filter(
        is_complete()
    )
    return bars_df.select("symbol", *_RECENT_BAR_SCHEMA.names).writeStream.foreachBatch(
        upsert_signals
    )


def update_signal_state(state_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Merge valid bars, possibly duplicated or out of order, into ``LIVE_SIGNALS_SCHEMA`` state.

    The state retains each symbol's latest 20 dates. This is exact even with late data: dates are
    only ever added, so an evicted date can never re-enter the window. Bars are deduplicated before
    the shuffle, which mitigates symbol skew in a way a per-symbol stateful function could not.
    """
    state_bars_df = state_df.select("symbol", inline("recent_bars"))
    recency_rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("trade_date"))
    )
    latest_bar = element_at("recent_bars", -1)
    return (
        deduplicate_bars(bars_df.unionByName(state_bars_df))
        .withColumn("recency", recency_rank)
        .filter(col("recency") <= LONG_LENGTH)
        .groupBy("symbol")
        .agg(
            sort_array(collect_list(struct(*_RECENT_BAR_SCHEMA.names))).alias(
                "recent_bars"
            )
        )
        .withColumns(
            {
                "trade_date": latest_bar["trade_date"],
                "close_price": latest_bar["close_price"],
                "ma5": _moving_average(SHORT_LENGTH),
                "ma20": _moving_average(LONG_LENGTH),
            }
        )
        .withColumn("signal", ma_signal("ma5", "ma20"))
        .select(*LIVE_SIGNALS_SCHEMA.names)
    )


def _moving_average(length: int) -> Column:
    closes = F.slice("recent_bars.close_price", -length, length)
    mean = aggregate(closes, lit(0.0), lambda acc, close: acc + close) / length
    return when(array_size("recent_bars") >= length, round_half_even(mean))
