"""Represent each symbol's daily returns as a vector aligned to a shared trading calendar.

Both the vectors and the calendar collected to the driver have at most one entry per trading day.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    struct,
    unix_date,
    when,
)

from candlemill.functions.numbers import finite_or_null
from candlemill.functions.series import symbol_date_window, growth
from candlemill.operators.clean import filter_priced_bars

# Minimum sample size, about three months. Fewer returns are too few to characterize a symbol.
MIN_RETURNS = 60

_CELLS_PER_MATRIX = 1_000_000


@dataclass(frozen=True)
class ReturnSeries:
    """Sparse return series, with one row of non-zero returns per symbol, and their calendar.

    ``days`` holds the sorted trading days as days since the Unix epoch. ``breadth`` is the maximum
    number of bars on any one day, which serves as an estimate of the symbol count.
    """

    rows: DataFrame
    days: np.ndarray
    breadth: int


def build_return_series(
    stored: DataFrame, min_returns: int = MIN_RETURNS
) -> ReturnSeries:
    """Build a series for each symbol that has at least ``min_returns`` returns, not all zero."""
    bars = filter_priced_bars(stored)
    epoch_day = unix_date("trade_date").alias("day")
    counts_by_day = dict(bars.groupBy(epoch_day).count().collect())
    daily_return = finite_or_null(growth("close_price", symbol_date_window()) - 1)
    is_nonzero = col("change") != 0
    series_df = (
        bars.select("symbol", epoch_day, daily_return.alias("change"))
        .groupBy("symbol")
        .agg(
            count("change").alias("returns"),
            collect_list(when(is_nonzero, struct("day", "change"))).alias("moves"),
        )
        .filter((col("returns") >= min_returns) & (array_size("moves") > 0))
        .select("symbol", "moves")
    )
    days = np.array(sorted(counts_by_day), dtype=np.int32)
    return ReturnSeries(series_df, days, max(counts_by_day.values(), default=0))


def iter_unit_vectors(
    batches: Iterator[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield symbols and their series as zero-mean, unit-norm matrix rows. Runs within a task.

    The dot product of two rows is the Pearson correlation of their series. To bound memory usage,
    each matrix holds fewer symbols as the calendar grows.
    """
    chunk_rows = 1 + _CELLS_PER_MATRIX // max(len(days), 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_rows):
            chunk = batch.slice(start, chunk_rows)
            yield chunk["symbol"], _standardise_returns(chunk, days)


def _standardise_returns(batch: pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    returns = batch["moves"].flatten()
    matrix = np.zeros((len(batch), len(days)))
    row_indices = pc.list_parent_indices(batch["moves"]).to_numpy()
    matrix[row_indices, np.searchsorted(days, returns.field("day"))] = returns.field(
        "change"
    )
    # Scale first so that squaring an extreme outlier from a bad price does not overflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix -= matrix.mean(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
