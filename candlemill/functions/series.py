"""Window expressions over a symbol's bars in date order.

Rows are expected to be unique by symbol and date. A window partition then holds at most one row per
calendar day, regardless of table size or duplicates in the feed.
"""

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    lag,
    lit,
    row_number,
    try_divide,
    when,
)

from candlemill.functions.numbers import as_column, nan_to_null, round_half_even

BUY, SELL, NEUTRAL = "BUY", "SELL", "NEUTRAL"


def symbol_date_window(*partition_cols: Column | str) -> WindowSpec:
    """Partition by symbol and any ``partition_cols``, and order by date with nulls last."""
    return Window.partitionBy("symbol", *partition_cols).orderBy(
        asc_nulls_last("trade_date")
    )


def last_rows(window: WindowSpec, length: int) -> WindowSpec:
    """Return the frame of the current row and the ``length - 1`` preceding rows."""
    return window.rowsBetween(1 - length, Window.currentRow)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def full_partition_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of the whole partition, keeping the window's ordering to reuse its sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def growth(value: Column | str, window: WindowSpec) -> Column:
    """Return the ratio to the previous row's value; null on the first row and after a zero."""
    return try_divide(value, lag(value).over(window))


def pct_change(
    value: Column | str, window: WindowSpec, decimals: int | None = 2
) -> Column:
    """Return the percentage change from the previous row; ``decimals=None`` disables rounding."""
    return _maybe_round((growth(value, window) - 1) * 100, decimals)


def moving_average(
    value: Column | str, length: int, window: WindowSpec, decimals: int | None = 2
) -> Column:
    """Return the mean of the last ``length`` rows; null if there are fewer or a value is missing.

    Rows are summed in order for every length, since floating-point rounding depends on the order.
    """
    if length < 1:
        raise ValueError(f"a moving average needs a length of at least 1, not {length}")
    # Sum skips nulls but propagates NaN, so NaN flags incomplete frames without a second aggregate.
    value_or_nan = coalesce(as_column(value).cast("double"), lit(math.nan))
    mean = _maybe_round(
        F.sum(value_or_nan).over(last_rows(window, length)) / length, decimals
    )
    return when(row_number().over(window) >= length, nan_to_null(mean))


def ma_signal(short_average: Column | str, long_average: Column | str) -> Column:
    """Return BUY if the short average is above the long one, SELL if below, otherwise NEUTRAL."""
    short_average = as_column(short_average)
    long_average = as_column(long_average)
    return (
        when(short_average > long_average, BUY)
        .when(short_average < long_average, SELL)
        .otherwise(NEUTRAL)
    )


def _maybe_round(value: Column, decimals: int | None) -> Column:
    return value if decimals is None else round_half_even(value, decimals)
