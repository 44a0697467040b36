"""Find the stored bars needed to warm up a batch's windows, without shuffling the history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    isnotnull,
    lit,
    percentile_approx,
    unix_date,
)

from candlemill.frames import broadcast_if_small, checkpointed
from candlemill.operators.clean import filter_priced_bars

# Fraction of a batch's symbols that may start before the date range scanned for all symbols.
_EARLY_SHARE = 0.01
_HOLIDAY_DAYS = 14


def get_warmup_bars(stored: DataFrame, batch: DataFrame, length: int) -> DataFrame:
    """Return priced stored bars covering at least ``length`` bars before each batch bar, per symbol.

    The last few weeks are enough for most symbols, so a date filter limits the scan. Older files
    are scanned only for symbols that still lack bars, e.g. due to a trading halt or outlier date.
    """
    day = unix_date("trade_date")
    bars = filter_priced_bars(stored)
    first_days = (
        batch.filter(isnotnull("symbol"))
        .groupBy("symbol")
        .agg(F.min(day).alias("first_day"))
    )
    first_days = checkpointed(first_days)
    start_percentile = percentile_approx("first_day", _EARLY_SHARE)
    symbol_count, start_day = first_days.agg(count("*"), start_percentile).first()
    cutoff_date = date_from_unix_date(
        lit((start_day or 0) - 2 * length - _HOLIDAY_DAYS)
    )
    is_recent = col("trade_date") >= cutoff_date

    recent_bars = bars.filter(is_recent).join(
        broadcast_if_small(first_days, symbol_count), "symbol"
    )
    warmup_counts = recent_bars.filter(day < col("first_day")).groupBy("symbol").count()
    complete = warmup_counts.filter(col("count") >= length)
    incomplete = checkpointed(first_days.join(complete, "symbol", "left_anti"))
    incomplete_count = incomplete.count()
    older_bars = bars.filter(~is_recent & lit(incomplete_count > 0))
    older_bars = older_bars.join(
        broadcast_if_small(incomplete, incomplete_count), "symbol", "left_semi"
    )
    return older_bars.unionByName(recent_bars.drop("first_day"))
