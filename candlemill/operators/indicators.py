"""Compute daily returns, moving averages and the moving average signal."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, when

from candlemill.functions.series import (
    symbol_date_window,
    ma_signal,
    moving_average,
    pct_change,
)
from candlemill.operators.clean import clean, to_bars
from candlemill.schemas import PROCESSED_BARS
from candlemill.settings import EXCHANGE_ZONE

# Window sizes, in bars, for ma5, ma20 and vol_ma5.
SHORT_LENGTH = 5
LONG_LENGTH = 20
VOLUME_LENGTH = 5


def add_indicators(
    bars: DataFrame, within: Sequence[str] = (), applies: Column | None = None
) -> DataFrame:
    """Add ``pct_change``, ``ma5``, ``ma20``, ``vol_ma5`` and ``signal`` to deduplicated bars.

    Windows are partitioned by symbol and ``within``, and count rows rather than calendar days. Rows
    where ``applies`` is false, by default those with a null symbol, get nulls and NEUTRAL. The
    signal compares the rounded averages, so it is consistent with the output columns.
    """
    window = symbol_date_window(*within)
    if applies is None:
        applies = col("symbol").isNotNull()
    indicators = {
        "pct_change": pct_change("close_price", window),
        "ma5": moving_average("close_price", SHORT_LENGTH, window),
        "ma20": moving_average("close_price", LONG_LENGTH, window),
        "vol_ma5": moving_average("volume", VOLUME_LENGTH, window, decimals=0),
    }
    enriched = bars.withColumns(
        {name: when(applies, expr) for name, expr in indicators.items()}
    )
    return enriched.withColumn("signal", ma_signal("ma5", "ma20"))


def add_loaded_at(bars: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Add ``loaded_at`` as a local timestamp literal, so it is stable across actions and retries."""
    timestamp = (loaded_at or dt.datetime.now()).replace(tzinfo=None)
    return bars.withColumn(
        "loaded_at", lit(timestamp.isoformat()).cast("timestamp_ntz")
    )


def process(
    raw: DataFrame,
    within: Sequence[str] = (),
    zone: str = EXCHANGE_ZONE,
    loaded_at: dt.datetime | None = None,
    for_sorting: bool = False,
) -> DataFrame:
    """Clean and enrich a raw batch, or one batch per ``within`` group. Triggers no Spark job.

    The result has the thirteen processed columns, followed by any extra input columns. With
    ``for_sorting``, rows are range-partitioned by symbol, so sorting the result needs no shuffle.
    """
    bars = clean(to_bars(raw, zone), within).drop("ingest_seq")
    if for_sorting:
        bars = bars.repartitionByRange(asc_nulls_last("symbol"))
    processed = add_loaded_at(add_indicators(bars, within), loaded_at)
    extra_cols = [
        name for name in processed.columns if name not in PROCESSED_BARS.names
    ]
    return processed.select(*PROCESSED_BARS.names, *extra_cols)
