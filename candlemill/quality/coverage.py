"""Feed archive coverage reports: tickers per run, and row counts and date ranges per symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
)

from candlemill.operators.extract import (
    filter_listed,
    get_listed_tickers,
    extract_scheduled_bars,
)
from candlemill.operators.ordering import with_sort_position
from candlemill.settings import DEFAULTS, Settings


def find_skipped_tickers(
    feed: DataFrame, snapshots: DataFrame, universe: DataFrame
) -> DataFrame:
    """Return one row per scheduled run and listed ticker that has no feed rows in that run.

    ``last_seen_snapshot`` is the latest earlier snapshot with the ticker. Each ticker's snapshot
    ids, at most one per weekday, are collected into an array so only the missing ones are exploded.
    """
    ticker_snapshots = feed.select("ticker", "snapshot_id").distinct()
    snapshots_by_ticker = ticker_snapshots.groupBy("ticker").agg(
        collect_list("snapshot_id").alias("seen")
    )
    ticker_coverage = (
        get_listed_tickers(universe)
        .join(snapshots_by_ticker, "ticker", "left")
        .select(
            "ticker",
            coalesce("seen", array()).alias("seen"),
            snapshots.agg(collect_list("snapshot_id")).scalar().alias("scheduled"),
        )
    )
    skipped = ticker_coverage.withColumn(
        "snapshot_id", explode(array_except("scheduled", "seen"))
    )
    last_seen = array_max(
        F.filter("seen", lambda seen_id: seen_id < col("snapshot_id"))
    )
    return skipped.select(
        "snapshot_id", "ticker", last_seen.alias("last_seen_snapshot")
    )


def summarise_extracts(
    feed: DataFrame,
    snapshots: DataFrame,
    universe: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the row, symbol and skipped-ticker counts and date range for each scheduled run."""
    ticker_stats = (
        extract_scheduled_bars(feed, snapshots, settings)
        .groupBy("snapshot_id", "ticker", "symbol")
        .agg(
            count("*").alias("rows"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    listed_stats = filter_listed(ticker_stats, universe)
    run_stats = listed_stats.groupBy("snapshot_id").agg(
        F.sum("rows").alias("rows_extracted"),
        count_distinct("symbol").alias("symbols"),
        count("*").alias("tickers"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    listed_count = get_listed_tickers(universe).agg(count("*")).scalar()
    return (
        snapshots.join(run_stats, "snapshot_id", "left")
        .fillna(0, ["rows_extracted", "symbols", "tickers"])
        .select(
            "snapshot_id",
            "rows_extracted",
            "symbols",
            (listed_count - col("tickers")).alias("tickers_skipped"),
            "first_date",
            "last_date",
        )
    )


def build_symbol_directory(bars: DataFrame) -> DataFrame:
    """List every symbol in the archive with its sort position, row count and date range."""
    symbol_stats = bars.groupBy("symbol").agg(
        count("*").alias("row_count"),
        count_distinct("snapshot_id").alias("snapshots"),
        count_distinct("trade_date").alias("trade_days"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    ranked_symbols = with_sort_position(symbol_stats, "sort_pos", "symbol")
    return ranked_symbols.select("symbol", "sort_pos", *symbol_stats.columns[1:])
