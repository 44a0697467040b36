"""Clean raw rows into one valid bar per symbol and date.

Invalid rows are dropped before deduplication, so the first *valid* record of each bar is kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from candlemill.functions.dates import to_trade_date
from candlemill.functions.numbers import (
    is_finite_positive,
    is_missing,
    is_positive,
    nan_to_null,
)
from candlemill.functions.symbols import symbol_of
from candlemill.schemas import BARS, KEY, PRICES, RAW_VALUES, VALUES
from candlemill.settings import EXCHANGE_ZONE, TICKER_SUFFIX

# Maps quote source column names to history table column names.
QUOTE_COLUMN_MAPPING = {
    "Date": "trade_date",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Volume": "volume",
}
_LANDED_COLUMN_MAPPING = {"bar_date": "trade_date", **dict(zip(RAW_VALUES, VALUES))}


def rename_columns(raw: DataFrame) -> DataFrame:
    """Rename quote source (``Close``) or landing (``bar_close``) columns to the history schema."""
    renames = QUOTE_COLUMN_MAPPING | _LANDED_COLUMN_MAPPING
    return raw.toDF(*(renames.get(name, name) for name in raw.columns))


def to_bars(raw: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Rename and cast the bar columns without dropping rows. Other columns pass through."""
    bars = rename_columns(raw)
    dtypes = {field.name: field.dataType for field in bars.schema}
    casts = {
        name: col(name).try_cast(BARS[name].dataType)
        for name in VALUES
        if name in dtypes and dtypes[name] != BARS[name].dataType
    }
    trade_date = to_trade_date("trade_date", dtypes["trade_date"], zone)
    return bars.withColumns({"trade_date": trade_date, **casts})


def feed_to_bars(feed: DataFrame, suffix: str = TICKER_SUFFIX) -> DataFrame:
    """Apply :func:`to_bars` to feed rows and derive ``symbol`` from ``ticker``."""
    return to_bars(feed).withColumn("symbol", symbol_of("ticker", suffix))


def is_complete() -> Column:
    """True for a bar with a close and a volume. Open, high and low may be missing."""
    return ~is_missing("close_price") & col("volume").isNotNull()


def is_valid() -> Column:
    """True for a bar that passes the cleaning filters, before deduplication. Never null.

    Negative volume is allowed on purpose: it must reach the quality gate and fail the batch.
    """
    return is_complete() & is_positive("close_price")


def has_key() -> Column:
    """True for a row with both a symbol and a date."""
    return col("symbol").isNotNull() & col("trade_date").isNotNull()


def is_priced() -> Column:
    """True for a row with a non-null key and a finite positive close, as needed for returns."""
    return has_key() & is_finite_positive("close_price")


def filter_priced_bars(history: DataFrame) -> DataFrame:
    """Keep the history rows that are usable for analysis; see :func:`is_priced`."""
    return history.filter(is_priced())


def drop_missing(bars: DataFrame) -> DataFrame:
    """Drop the rows with a missing close or volume."""
    return bars.filter(is_complete())


def filter_positive_close(bars: DataFrame) -> DataFrame:
    """Keep the rows with a positive close."""
    return bars.filter(is_positive("close_price"))


def deduplicate_bars(bars: DataFrame, key_cols: Sequence[str] = KEY) -> DataFrame:
    """Keep the row with the lowest ``ingest_seq`` per key, treating null keys as equal.

    Uses an aggregate rather than a ranking window, so duplicates are combined map-side and a hot
    key does not skew the shuffle. Without an ``ingest_seq`` column there is no arrival order, so
    the smallest row is kept to make the result deterministic.
    """
    value_cols = [name for name in bars.columns if name not in key_cols]
    if "ingest_seq" in value_cols:
        agg_exprs = [min_by(name, "ingest_seq").alias(name) for name in value_cols]
    else:
        agg_exprs = [
            F.min(struct(*value_cols))[name].alias(name) for name in value_cols
        ]
    return bars.groupBy(*key_cols).agg(*agg_exprs).select(*bars.columns)


def nullify_nan_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN prices with null so that missing prices have a single representation."""
    return bars.withColumns({price: nan_to_null(price) for price in PRICES})


def clean(bars: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the first valid row per symbol and date in each group of the ``within`` columns."""
    valid_bars = filter_positive_close(drop_missing(bars))
    return nullify_nan_prices(deduplicate_bars(valid_bars, (*within, *KEY)))
