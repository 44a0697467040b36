"""Extract the rows for a run from the landed feed."""

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, desc, lit

from candlemill.functions.dates import date_of_text, months_before
from candlemill.functions.symbols import symbol_of
from candlemill.operators.calendar import join_snapshots
from candlemill.operators.clean import feed_to_bars
from candlemill.operators.keys import join_null_safe
from candlemill.schemas import BARS, RAW_BARS
from candlemill.settings import DEFAULTS, LOOKBACK_MONTHS, TICKER_SUFFIX, Settings


def get_listed_tickers(universe: DataFrame) -> DataFrame:
    """Return the distinct tickers in the manually maintained universe, untrimmed and case-sensitive."""
    return universe.filter(col("ticker").isNotNull()).select("ticker").distinct()


def get_listed_symbols(universe: DataFrame, suffix: str = TICKER_SUFFIX) -> DataFrame:
    """Return the distinct normalized symbols of the listed tickers."""
    tickers = universe.filter(col("ticker").isNotNull())
    return tickers.select(symbol_of("ticker", suffix).alias("symbol")).distinct()


def filter_listed(feed: DataFrame, universe: DataFrame) -> DataFrame:
    """Filter the feed to tickers listed in the universe.

    The universe grows with the market, so there is no broadcast hint. Spark broadcasts it while it
    is under the size threshold, and otherwise uses a shuffle join and splits skewed partitions.
    """
    return join_null_safe(feed, get_listed_tickers(universe), ["ticker"], "left_semi")


def filter_lookback(
    feed: DataFrame, as_of: dt.date, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Filter to rows dated from ``months`` calendar months before ``as_of`` through ``as_of``.

    ISO dates sort lexicographically, so the bounds are compared as strings for predicate pushdown.
    """
    bar_date = col("bar_date")
    start = months_before(as_of, months)
    end = as_of + dt.timedelta(days=1)
    in_period = (bar_date >= start.isoformat()) & (bar_date < end.isoformat())
    return feed.filter(in_period & date_of_text(bar_date).isNotNull())


def filter_latest_period(
    feed: DataFrame, snapshots: DataFrame, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Return the latest snapshot's rows within its lookback period, including unlisted tickers.

    The snapshot is collected first, so its id and dates are pushed down to the scan as literals.
    """
    latest = (
        snapshots.orderBy(desc("snapshot_id")).select("snapshot_id", "as_of").first()
    )
    if latest is None:
        return feed.filter(lit(False))
    snapshot_df = feed.filter(col("snapshot_id") == latest.snapshot_id)
    return filter_lookback(snapshot_df, latest.as_of, months)


def project_raw(feed: DataFrame, suffix: str = TICKER_SUFFIX) -> DataFrame:
    """Add a ``symbol`` column to the feed and select the raw batch columns."""
    return feed.withColumn("symbol", symbol_of("ticker", suffix)).select(
        *RAW_BARS.names
    )


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union a few feed batches by column name. Duplicates are kept; missing columns are null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def extract_scheduled_bars(
    feed: DataFrame, snapshots: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the uncleaned bars within each scheduled run's lookback period, without a shuffle.

    Rows keep their ``snapshot_id`` and ``ticker``; rows from unknown snapshots are dropped. Callers
    that aggregate the result should do so before :func:`filter_listed`, which may shuffle.
    """
    periods = snapshots.select(
        "snapshot_id",
        add_months("as_of", -settings.lookback_months).alias("start"),
        "as_of",
    )
    return (
        join_snapshots(feed_to_bars(feed, settings.ticker_suffix), periods)
        .filter(col("trade_date").between(col("start"), col("as_of")))
        .select(*BARS.names, "ingest_seq", "snapshot_id", "ticker")
    )
