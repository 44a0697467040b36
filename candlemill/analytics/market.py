"""Daily and monthly market-wide metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    percentile_approx,
    product,
    row_number,
    trunc,
    when,
)

from candlemill.functions.series import (
    BUY,
    NEUTRAL,
    SELL,
    symbol_date_window,
    growth,
    pct_change,
    cumulative_frame,
)
from candlemill.operators.calendar import date_window
from candlemill.operators.clean import filter_priced_bars
from candlemill.operators.extract import get_listed_symbols
from candlemill.operators.indicators import add_indicators
from candlemill.settings import TICKER_SUFFIX

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def breadth(stored: DataFrame) -> DataFrame:
    """Compute daily advancer, decliner and signal counts, and the advance-decline line."""
    close = col("close_price")
    previous_close = col("previous_close")
    bars = filter_priced_bars(stored).withColumn(
        "previous_close", lag(close).over(symbol_date_window())
    )
    daily_counts = (
        add_indicators(bars)
        .groupBy("trade_date")
        .agg(
            count("*").alias("symbols"),
            count_if(close > previous_close).alias("advancers"),
            count_if(close < previous_close).alias("decliners"),
            count_if(close == previous_close).alias("unchanged"),
            *(
                count_if(col("signal") == signal).alias(f"{signal.lower()}_count")
                for signal in (BUY, SELL, NEUTRAL)
            ),
        )
    )
    net_advances = col("advancers") - col("decliners")
    return daily_counts.withColumn(
        "ad_line", F.sum(net_advances).over(cumulative_frame(date_window()))
    )


def compute_index_levels(
    stored: DataFrame,
    universe: DataFrame,
    base: float = 100,
    suffix: str = TICKER_SUFFIX,
) -> DataFrame:
    """Compute an equal-weight index of the listed symbols, rebalanced daily."""
    constituent_bars = filter_priced_bars(stored).join(
        get_listed_symbols(universe, suffix), "symbol", "left_semi"
    )
    daily_growth = (
        constituent_bars.withColumn(
            "growth", growth("close_price", symbol_date_window())
        )
        .groupBy("trade_date")
        .agg(
            count("growth").alias("members"),
            coalesce(avg("growth"), lit(1.0)).alias("day_growth"),
        )
    )
    return daily_growth.withColumn(
        "index_level",
        base * product("day_growth").over(cumulative_frame(date_window())),
    )


def find_top_movers(stored: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers, breaking ties by symbol.

    Spark applies the rank limit within each task before shuffling by day.
    """
    change = col("pct_change")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs(change).desc(), "symbol"
    )
    return (
        filter_priced_bars(stored)
        .withColumn("pct_change", pct_change("close_price", symbol_date_window()))
        .filter(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
        .withColumn("mover_rank", row_number().over(rank_window))
        .filter(col("mover_rank") <= top_n)
        .select("trade_date", "side", "mover_rank", "symbol", change, "close_price")
    )


def compute_monthly_quantiles(
    stored: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.00025,
) -> DataFrame:
    """Estimate monthly percentiles of daily percent changes, using one mergeable sketch per month.

    Each estimate is an observed value with a relative rank error of at most ``rank_error``.
    """
    changes = filter_priced_bars(stored).select(
        trunc("trade_date", "month").alias("month_start"),
        pct_change("close_price", symbol_date_window(), decimals=None).alias("change"),
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("change", probabilities, round(1 / rank_error))
    monthly_estimates = (
        changes.filter(col("change").isNotNull())
        .groupBy("month_start")
        .agg(count("*").alias("observations"), estimates.alias("estimate"))
        .withColumn("percent_point", lit(list(percentiles)))
    )
    exploded = monthly_estimates.select(
        "month_start", "observations", inline(arrays_zip("percent_point", "estimate"))
    )
    return exploded.select("month_start", "percent_point", "observations", "estimate")
