"""Backtests of moving average strategies: long only, filled at the close, no transaction costs."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    struct,
    when,
)

from candlemill.analytics.signals import compute_signal_history
from candlemill.frames import checkpointed
from candlemill.functions.series import BUY, symbol_date_window, moving_average
from candlemill.operators.clean import filter_priced_bars
from candlemill.operators.histories import Histories, map_histories
from candlemill.operators.medians import aggregate_with_median
from candlemill.schemas import DATE, DOUBLE, KEY, TEXT, schema_of

TRADES_SCHEMA = schema_of(
    symbol=TEXT,
    entry_date=DATE,
    entry_price=DOUBLE,
    exit_date=DATE,
    exit_price=DOUBLE,
    peak_price=DOUBLE,
)


def backtest_signal(stored: DataFrame) -> DataFrame:
    """Compare each symbol's growth from holding every bar after a BUY with buy-and-hold."""
    bars = compute_signal_history(stored).withColumns(
        {"next_growth": _next_bar_growth(), "turns_buy": _is_buy_entry()}
    )
    has_next = col("next_growth").isNotNull()
    position_growth = when(col("signal") == BUY, col("next_growth"))
    first_close = min_by("close_price", "trade_date")
    return bars.groupBy("symbol").agg(
        count("*").alias("bars"),
        count(position_growth).alias("bars_held"),
        count_if(col("turns_buy") & has_next).alias("entries"),
        _compound_growth(position_growth).alias("strategy_growth"),
        (max_by("close_price", "trade_date") / first_close).alias("hold_growth"),
    )


def sweep_ma_lengths(
    stored: DataFrame,
    short_lengths: Sequence[int] = (5, 10, 20),
    long_lengths: Sequence[int] = (20, 50, 100),
) -> DataFrame:
    """Backtest the crossover strategy on all symbols for each pair of lengths with short < long.

    Trading starts once the longest average is available, so every pair is tested on the same bars.
    Symbols whose history ends by then are excluded. The history is sorted once for the whole grid.
    """
    grid = [
        (short, long)
        for short in short_lengths
        for long in long_lengths
        if short < long
    ]
    window = symbol_date_window()
    averages = {
        f"ma{length}": moving_average("close_price", length, window)
        for length in sorted({*short_lengths, *long_lengths})
    }
    tradable_bars = (
        filter_priced_bars(stored)
        .withColumns(
            {
                "bar_no": row_number().over(window),
                "next_growth": _next_bar_growth(),
                **averages,
            }
        )
        .filter((col("bar_no") >= max(long_lengths)) & col("next_growth").isNotNull())
    )

    def build_metrics(short: int, long: int) -> Column:
        position_growth = when(col(f"ma{short}") > col(f"ma{long}"), col("next_growth"))
        return struct(
            lit(short).alias("short_len"),
            lit(long).alias("long_len"),
            count(position_growth).alias("held"),
            _compound_growth(position_growth).alias("growth"),
        )

    results = (
        tradable_bars.groupBy("symbol")
        .agg(array(*(build_metrics(*lengths) for lengths in grid)).alias("results"))
        .select(inline("results"))
    )
    return aggregate_with_median(
        checkpointed(results),
        ["short_len", "long_len"],
        "growth",
        "median_growth",
        count("*").alias("symbols"),
        F.sum("held").alias("bars_held"),
        avg("growth").alias("mean_growth"),
    )


def backtest_trailing_stop(
    stored: DataFrame, stop_loss: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Enter on a new BUY signal and exit once the close is ``stop_loss`` below its post-entry peak.

    Signals are ignored during a trade, including on its exit bar. Open trades have a null exit.
    ``stop_loss`` is a Fraction so that rounding does not miss a close exactly at the stop price.
    """
    bars = compute_signal_history(stored).select(
        *KEY, "close_price", _is_buy_entry().alias("turns_buy")
    )
    return map_histories(
        bars, partial(_simulate_trades, keep=1 - stop_loss), TRADES_SCHEMA
    )


def _simulate_trades(histories: Histories, keep: Fraction) -> pa.Table:
    close = histories.values("close_price")
    # For each bar, the row index of its trade's entry, or -1 if there is no open position.
    entry_rows = np.where(histories.values("turns_buy"), np.arange(len(close)), -1)
    peak = close.copy()
    stop_hit = np.zeros(len(close), dtype=bool)
    for _, rows in histories.steps():
        held_rows = rows[(entry_rows[rows - 1] >= 0) & ~stop_hit[rows - 1]]
        entry_rows[held_rows] = entry_rows[held_rows - 1]
        peak[held_rows] = np.maximum(peak[held_rows - 1], close[held_rows])
        stop_hit[held_rows] = (
            keep.denominator * close[held_rows] <= keep.numerator * peak[held_rows]
        )
    end_rows = np.union1d(np.flatnonzero(stop_hit), histories.last_rows())
    end_rows = end_rows[entry_rows[end_rows] >= 0]
    entries = histories.table.take(entry_rows[end_rows])
    exits = histories.table.take(pa.array(end_rows, mask=~stop_hit[end_rows]))
    return pa.table(
        {
            "symbol": entries["symbol"],
            "entry_date": entries["trade_date"],
            "entry_price": entries["close_price"],
            "exit_date": exits["trade_date"],
            "exit_price": exits["close_price"],
            "peak_price": peak[end_rows],
        }
    )


def _next_bar_growth() -> Column:
    return lead("close_price").over(symbol_date_window()) / col("close_price")


def _is_buy_entry() -> Column:
    return (col("signal") == BUY) & ~lag("signal").over(
        symbol_date_window()
    ).eqNullSafe(BUY)


def _compound_growth(growth: Column) -> Column:
    return coalesce(product(growth), lit(1.0))
