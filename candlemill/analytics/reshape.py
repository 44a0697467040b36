"""Forward filling, resampling and corporate action adjustment of daily bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    last,
    lead,
    lit,
    max_by,
    min_by,
    product,
    sequence,
    struct,
    trunc,
    when,
)

from candlemill.functions.numbers import is_finite_positive
from candlemill.functions.series import symbol_date_window, preceding_frame
from candlemill.operators.calendar import join_days, build_market_calendar
from candlemill.operators.clean import nullify_nan_prices, has_key, filter_priced_bars
from candlemill.schemas import KEY


def fill_missing_days(stored: DataFrame) -> DataFrame:
    """Forward-fill each symbol's missing market days between its first and last bar.

    A filled row has the latest close, from ``source_date``, and zero volume. Each bar is exploded
    into the days up to the next bar, which avoids a cross join of symbols with the calendar.
    """
    bars = filter_priced_bars(stored)
    calendar = build_market_calendar(bars)
    fill_ranges = join_days(bars, calendar).select(
        "symbol",
        col("trade_date").alias("source_date"),
        "close_price",
        "volume",
        col("day_no").alias("first_day"),
        coalesce(lead("day_no").over(symbol_date_window()) - 1, "day_no").alias(
            "last_day"
        ),
    )
    days = fill_ranges.withColumn("day_no", explode(sequence("first_day", "last_day")))
    is_filled = col("trade_date") != col("source_date")
    return join_days(days, calendar, "day_no").select(
        *KEY,
        "close_price",
        when(is_filled, 0).otherwise(col("volume")).alias("volume"),
        "source_date",
        is_filled.alias("is_filled"),
    )


def resample(
    stored: DataFrame, frequencies: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Aggregate bars by week (from Monday), month, quarter or year, including partial periods."""
    trade_date = col("trade_date")
    periods = [
        struct(
            lit(freq).alias("period_kind"),
            trunc(trade_date, freq).alias("period_start"),
        )
        for freq in frequencies
    ]
    open_date = when(col("open_price").isNotNull(), trade_date)
    return (
        nullify_nan_prices(filter_priced_bars(stored))
        .select("*", inline(array(*periods)))
        .groupBy("symbol", "period_kind", "period_start")
        .agg(
            min_by("open_price", open_date).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", trade_date).alias("close_price"),
            F.sum("volume").alias("volume"),
            count("*").alias("bars"),
            F.max(trade_date).alias("last_date"),
        )
    )


def extract_corporate_actions(feed_bars: DataFrame) -> DataFrame:
    """Return the latest version of each dividend and split in the uncleaned feed bars."""
    has_action = is_finite_positive("dividends") | is_finite_positive("stock_splits")
    latest = (
        max_by(name, "ingest_seq").alias(name) for name in ("dividends", "stock_splits")
    )
    return feed_bars.filter(has_action & has_key()).groupBy(*KEY).agg(*latest)


def adjust_closes(stored: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust each close for all later corporate actions, as the feed does for old bars.

    An action's factor is ``(1 - dividend / previous close) / split``. A dividend that isn't
    between zero and that close is ignored. Actions are unioned with the bars and sorted just before
    the bar of the same date, which avoids joining them to every earlier bar.
    """
    close = col("close_price")
    dividend = col("dividends")
    split = col("stock_splits")
    is_bar = col("is_bar")
    prev_close = col("close_before")
    timeline = (
        filter_priced_bars(stored)
        .select(*KEY, close)
        .unionByName(actions, allowMissingColumns=True)
        .withColumn("is_bar", close.isNotNull())
    )
    symbol_window = Window.partitionBy("symbol")
    past_window = preceding_frame(symbol_window.orderBy("trade_date", is_bar))
    future_window = preceding_frame(
        symbol_window.orderBy(desc("trade_date"), is_bar.desc())
    )
    div_yield = when(
        (dividend > 0) & (dividend < prev_close), dividend / prev_close
    ).otherwise(0)
    factor = when(
        ~is_bar, (1 - div_yield) / when(is_finite_positive(split), split).otherwise(1)
    )
    return (
        timeline.withColumn(
            "close_before", last(close, ignorenulls=True).over(past_window)
        )
        .withColumn(
            "price_factor", coalesce(product(factor).over(future_window), lit(1.0))
        )
        .filter(is_bar)
        .select(
            *KEY,
            close,
            "price_factor",
            (close * col("price_factor")).alias("adj_close"),
        )
    )
