"""Rolling-window indicators over each symbol's bars."""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    row_number,
    stddev_pop,
    stddev_samp,
    unix_date,
    when,
)

from candlemill.functions.numbers import finite_or_null
from candlemill.functions.series import (
    symbol_date_window,
    preceding_frame,
    growth,
    last_rows,
    moving_average,
)
from candlemill.operators.clean import filter_priced_bars
from candlemill.operators.indicators import LONG_LENGTH, VOLUME_LENGTH
from candlemill.schemas import KEY

TRADING_DAYS_PER_YEAR = 252


class MovingAverageSpec(NamedTuple):
    """The source column, window length in bars and decimal places of a moving average."""

    column: str
    length: int
    decimals: int | None = 2


LONG_TERM_AVERAGES = {
    "ma50": MovingAverageSpec("close_price", 50),
    "ma200": MovingAverageSpec("close_price", 200),
    "high_ma10": MovingAverageSpec("high_price", 10),
    "vol_ma20": MovingAverageSpec("volume", 20, decimals=0),
}


def compute_moving_averages(
    stored: DataFrame, specs: Mapping[str, MovingAverageSpec]
) -> DataFrame:
    """Compute the named moving averages. Each is null unless all its window's values are finite."""
    return filter_priced_bars(stored).select(
        *KEY,
        *(
            moving_average(
                finite_or_null(column), length, symbol_date_window(), decimals
            ).alias(name)
            for name, (column, length, decimals) in specs.items()
        ),
    )


def bands(
    stored: DataFrame, length: int = LONG_LENGTH, num_stddev: float = 2
) -> DataFrame:
    """Compute Bollinger Bands over the last ``length`` closes, and the annualised volatility.

    The volatility needs ``length`` returns, so it starts one bar after the bands.
    """
    window = symbol_date_window()
    rolling_window = last_rows(window, length)
    rolling_stats = filter_priced_bars(stored).withColumns(
        {
            "bar_no": row_number().over(window),
            "mid_band": avg("close_price").over(rolling_window),
            "width": num_stddev * stddev_pop("close_price").over(rolling_window),
            "daily": stddev_samp(growth("close_price", window) - 1).over(
                rolling_window
            ),
        }
    )
    annualised_volatility = col("daily") * math.sqrt(TRADING_DAYS_PER_YEAR)
    return rolling_stats.filter(col("bar_no") >= length).select(
        *KEY,
        "mid_band",
        (col("mid_band") + col("width")).alias("upper_band"),
        (col("mid_band") - col("width")).alias("lower_band"),
        when(col("bar_no") > length, annualised_volatility).alias("volatility"),
    )


def compute_rolling_extremes(stored: DataFrame, weeks: int = 52) -> DataFrame:
    """Compute the highest and lowest close over the past ``weeks`` and flag new highs and lows.

    A sliding frame would scan a year of bars for every bar. Instead, dates are partitioned into
    blocks of the window length. A bar's window is then the previous block from the same offset on,
    plus its own block up to that offset, and both parts need only a running min and max.
    """
    window_days = 7 * weeks
    close = col("close_price")
    day = unix_date("trade_date")
    bucketed = (
        filter_priced_bars(stored)
        .repartition("symbol")
        .select(*KEY, close, explode(array(lit(0), lit(1))).alias("carried"))
        .withColumns(
            {
                "block": floor(day / window_days) + col("carried"),
                "offset": pmod(day, window_days),
            }
        )
    )
    block_window = Window.partitionBy("symbol", "block")
    suffix_window = block_window.orderBy(desc("offset"))
    prefix_window = preceding_frame(block_window.orderBy("offset"))
    prev_block_close = when(col("carried") == 1, close)
    prior_extremes = (
        bucketed.withColumns(
            {
                "high": F.max(prev_block_close).over(suffix_window),
                "low": F.min(prev_block_close).over(suffix_window),
            }
        )
        .filter(col("carried") == 0)
        .withColumns(
            {
                "high": greatest("high", F.max(close).over(prefix_window)),
                "low": least("low", F.min(close).over(prefix_window)),
            }
        )
    )
    return prior_extremes.select(
        *KEY,
        greatest("high", close).alias(f"high_{weeks}w"),
        least("low", close).alias(f"low_{weeks}w"),
        (close > coalesce("high", close)).alias("new_high"),
        (close < coalesce("low", close)).alias("new_low"),
    )


def find_volume_spikes(
    stored: DataFrame, factor: float = 3, length: int = VOLUME_LENGTH
) -> DataFrame:
    """Return bars with over ``factor`` times the mean volume of the previous ``length`` bars."""
    window = symbol_date_window()
    close = col("close_price")
    prev_close = col("previous_close")
    baseline = col("base_volume")
    direction = (
        when(close > prev_close, "up")
        .when(close < prev_close, "down")
        .otherwise("flat")
    )
    return (
        filter_priced_bars(stored)
        .withColumn("average", moving_average("volume", length, window, decimals=0))
        .withColumns(
            {
                "base_volume": lag("average").over(window),
                "previous_close": lag(close).over(window),
            }
        )
        .filter((baseline > 0) & (col("volume") > factor * baseline))
        .select(
            *KEY,
            "volume",
            baseline,
            (col("volume") / baseline).alias("ratio"),
            direction.alias("direction"),
        )
    )
