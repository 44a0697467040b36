"""Audits of the stored history for data quality issues that load validation does not catch."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    col,
    explode,
    expr,
    get,
    lag,
    lead,
    row_number,
    shiftright,
    sort_array,
    when,
)

from candlemill.functions.series import full_partition_frame, symbol_date_window
from candlemill.operators.calendar import date_window, join_days, build_market_calendar
from candlemill.operators.clean import nullify_nan_prices, has_key, filter_priced_bars
from candlemill.operators.extract import get_listed_symbols
from candlemill.schemas import KEY, PRICES
from candlemill.settings import TICKER_SUFFIX


def find_range_violations(stored_bars: DataFrame) -> DataFrame:
    """Return one row per stored row and failed check. Missing values never fail a comparison."""
    prices = open_price, high, low, close = [col(name) for name in PRICES]
    checks = {
        "null_key": ~has_key(),
        "price": _any_of(price <= 0 for price in prices),
        "volume": col("volume") < 0,
        "missing_price": _any_of(price.isNull() for price in prices),
        "high_below_low": high < low,
        "outside_range": (low <= high)
        & (~open_price.between(low, high) | ~close.between(low, high)),
    }
    failed_checks = array_compact(
        array(*(when(cond, name) for name, cond in checks.items()))
    )
    invalid_bars = nullify_nan_prices(stored_bars).filter(_any_of(checks.values()))
    return invalid_bars.select(*KEY, explode(failed_checks).alias("check_name"))


def find_price_outliers(
    stored_bars: DataFrame,
    half_window: int = 5,
    min_bars: int = 5,
    tolerance: float = 0.25,
) -> DataFrame:
    """Find closes whose relative deviation from the centred rolling median exceeds ``tolerance``.

    The window covers the bar and up to ``half_window`` bars on each side, and must hold at least
    ``min_bars`` bars. The median lies between the window's minimum and maximum, so a window is
    sorted only if the close is out of tolerance against one of those.
    """
    close = col("close_price")
    max_ratio = 1 + tolerance
    min_ratio = 1 - tolerance
    window_closes = [
        lead(close, offset).over(symbol_date_window())
        for offset in range(-half_window, half_window + 1)
    ]
    candidates = (
        filter_priced_bars(stored_bars)
        .select(*KEY, close, array(*window_closes).alias("around"))
        .filter(
            (close > max_ratio * array_min("around"))
            | (close < min_ratio * array_max("around"))
        )
        .withColumn("around", sort_array(array_compact("around")))
    )
    size = array_size("around")
    lower_mid, upper_mid = (
        get("around", shiftright(count, 1)) for count in (size - 1, size)
    )
    median = col("median_close")
    return (
        candidates.filter(size >= min_bars)
        .select(*KEY, close, ((lower_mid + upper_mid) / 2).alias("median_close"))
        .filter((close > max_ratio * median) | (close < min_ratio * median))
        .withColumn("ratio", close / median)
    )


def find_calendar_gaps(stored_bars: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between each symbol's consecutive stored dates."""
    stored_keys = stored_bars.filter(has_key()).select(*KEY)
    calendar = build_market_calendar(stored_keys).withColumns(
        {
            "day_before": lag("trade_date").over(date_window()),
            "day_after": lead("trade_date").over(date_window()),
        }
    )
    gap_length = col("day_no") - lag("day_no").over(symbol_date_window()) - 1
    return (
        join_days(stored_keys, calendar)
        .select(
            "symbol",
            lag("day_after").over(symbol_date_window()).alias("gap_start"),
            col("day_before").alias("gap_end"),
            gap_length.cast("long").alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def missing_days(stored_bars: DataFrame) -> DataFrame:
    """Return the symbol and date of each trading day in a gap from :func:`find_calendar_gaps`."""
    stored_keys = stored_bars.filter(has_key()).select(*KEY)
    calendar = build_market_calendar(stored_keys)
    gap_days = (
        join_days(stored_keys, calendar)
        .withColumn("previous", lag("day_no").over(symbol_date_window()))
        .filter("day_no > previous + 1")
        .select(
            "symbol",
            explode(expr("sequence(previous + 1, day_no - 1)")).alias("day_no"),
        )
    )
    return join_days(gap_days, calendar, "day_no").select(*KEY)


def check_freshness(
    stored_bars: DataFrame,
    universe: DataFrame,
    min_flat_bars: int = 5,
    suffix: str = TICKER_SUFFIX,
) -> DataFrame:
    """Classify each listed symbol as ``absent``, ``lagging``, ``frozen`` or ``current``.

    ``days_behind`` counts the trading days since its last bar, and ``flat_bars`` counts its
    trailing identical closes. The price is frozen once that count reaches ``min_flat_bars``.
    """
    bars = filter_priced_bars(stored_bars)
    close_changed = ~col("close_price").eqNullSafe(
        lag("close_price").over(symbol_date_window())
    )
    last_change_bar_no = F.max(when(col("moved"), col("bar_no")))
    symbol_stats = (
        bars.withColumns(
            {"moved": close_changed, "bar_no": row_number().over(symbol_date_window())}
        )
        .groupBy("symbol")
        .agg(
            F.max("trade_date").alias("last_date"),
            (F.count("*") - last_change_bar_no + 1).alias("flat_bars"),
        )
    )
    lag_by_date = build_market_calendar(bars).select(
        col("trade_date").alias("last_date"),
        (F.count("*").over(full_partition_frame(date_window())) - col("day_no")).alias(
            "days_behind"
        ),
    )
    listed_symbols = get_listed_symbols(universe, suffix)
    status = (
        when(col("last_date").isNull(), "absent")
        .when(col("days_behind") > 0, "lagging")
        .when(col("flat_bars") >= min_flat_bars, "frozen")
        .otherwise("current")
    )
    return listed_symbols.join(
        join_days(symbol_stats, lag_by_date, "last_date"), "symbol", "left"
    ).select("symbol", status.alias("status"), "last_date", "days_behind", "flat_bars")


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)
