"""Recursively smoothed indicators (MACD and RSI), which depend on a symbol's full history."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.operators.clean import filter_priced_bars
from candlemill.operators.histories import Histories, map_histories
from candlemill.schemas import DATE, DOUBLE, KEY, TEXT, schema_of

RSI_SCHEMA = schema_of(
    symbol=TEXT, trade_date=DATE, avg_gain=DOUBLE, avg_loss=DOUBLE, rsi=DOUBLE
)


def macd(
    stored: DataFrame, fast: int = 12, slow: int = 26, trigger: int = 9
) -> DataFrame:
    """Compute each bar's fast and slow EMA, MACD line and trigger (signal) line.

    An EMA of length n is seeded with the first value and uses a smoothing factor of 2/(n+1).
    """
    indicator_names = (f"ema{fast}", f"ema{slow}", "macd", "macd_trigger")
    schema = schema_of(
        symbol=TEXT, trade_date=DATE, **dict.fromkeys(indicator_names, DOUBLE)
    )

    def compute_macd(histories: Histories) -> pa.Table:
        close = histories.values("close_price")
        fast_ema = _exponential_average(close, histories, fast)
        slow_ema = _exponential_average(close, histories, slow)
        macd_line = fast_ema - slow_ema
        values = [
            fast_ema,
            slow_ema,
            macd_line,
            _exponential_average(macd_line, histories, trigger),
        ]
        return pa.table([*histories.table.select(KEY).columns, *values], schema.names)

    return map_histories(_select_closes(stored), compute_macd, schema)


def rsi(stored: DataFrame, length: int = 14) -> DataFrame:
    """Compute the relative strength index after ``length`` warm-up bars; 50 for a flat series."""
    return map_histories(
        _select_closes(stored), partial(_compute_rsi, length=length), RSI_SCHEMA
    )


def _select_closes(stored: DataFrame) -> DataFrame:
    return filter_priced_bars(stored).select(*KEY, "close_price")


def _exponential_average(
    values: np.ndarray, histories: Histories, length: int
) -> np.ndarray:
    average = values.copy()
    for _, indices in histories.steps():
        previous = average[indices - 1]
        average[indices] = previous + 2 / (length + 1) * (values[indices] - previous)
    return average


def _compute_rsi(histories: Histories, length: int) -> pa.Table:
    change = np.diff(histories.values("close_price"), prepend=0)
    gain = _wilder_average(np.maximum(change, 0), histories, length)
    loss = _wilder_average(np.maximum(-change, 0), histories, length)
    rsi_values = np.divide(
        100 * gain, gain + loss, out=np.full_like(gain, 50), where=gain + loss > 0
    )
    columns = [
        *histories.table.select(KEY).columns,
        gain,
        loss,
        np.minimum(rsi_values, 100),
    ]
    return pa.table(columns, RSI_SCHEMA.names).filter(histories.positions() >= length)


def _wilder_average(
    changes: np.ndarray, histories: Histories, length: int
) -> np.ndarray:
    """Apply Wilder's smoothing, seeded with the simple mean of the first ``length`` changes.

    Earlier positions hold a running sum.
    """
    average = np.zeros_like(changes)
    for position, indices in histories.steps():
        weight = length - 1 if position > length else 1
        divisor = length if position >= length else 1
        average[indices] = (weight * average[indices - 1] + changes[indices]) / divisor
    return average
