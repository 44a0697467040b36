"""Data quality reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.audit import audit_cleaning
from candlemill.operators.clean import feed_to_bars, to_bars
from candlemill.quality import batches, coverage, reconcile, revisions, sketches, store
from candlemill.sources.tables import Tables
from candlemill.storage import unique_shared_path


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning drops from each snapshot, by cause.

    A spike in one cause indicates what changed in the feed.
    """
    return audit_cleaning(_read_feed_bars(spark, data_dir), ["snapshot_id"]).drop(
        "missing_closes"
    )


def missing_close_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing close rate per snapshot, both overall and by ticker.

    This distinguishes a feed-wide outage from a few failing tickers.
    """
    return batches.compute_missing_close_rates(_read_feed_bars(spark, data_dir))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each snapshot and count their distinct variants.

    Exact duplicates are harmless. When values conflict, ingestion order decides what gets stored.
    """
    return batches.find_duplicate_keys(_read_feed_bars(spark, data_dir))


def rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each row dropped from the raw batch, with the reason and the row kept instead."""
    bars = to_bars(Tables(spark, data_dir).raw_bars)
    return batches.quarantine(bars, unique_shared_path(spark, "quarantine"))


def skipped_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the listed tickers that are missing from each scheduled run's snapshot.

    The last-seen snapshot distinguishes a transient failure from a delisting or a mistyped ticker.
    """
    tables = Tables(spark, data_dir)
    return coverage.find_skipped_tickers(
        tables.feed_bars, tables.feed_snapshots, tables.universe
    )


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each scheduled run's row count and coverage to detect partial or empty extracts."""
    tables = Tables(spark, data_dir)
    return coverage.summarise_extracts(
        tables.feed_bars, tables.feed_snapshots, tables.universe
    )


def rows_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered list of the feed archive's symbols, with row counts and date coverage."""
    return coverage.build_symbol_directory(_read_feed_bars(spark, data_dir))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change log of each bar's close and volume across snapshots.

    This provides the point-in-time values that a backtest needs to avoid look-ahead bias.
    """
    return revisions.build_version_history(_read_feed_bars(spark, data_dir))


def signal_repaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose signal changed between runs.

    The history keeps the first signal, so it may disagree with a recomputation for these bars.
    """
    return revisions.find_repainted_signals(_read_feed_bars(spark, data_dir))


def late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that arrived after later dates of the same symbol, with their delay in days.

    The delays indicate how long each run's lookback window needs to be.
    """
    return revisions.find_late_arrivals(
        _read_feed_bars(spark, data_dir), Tables(spark, data_dir).feed_snapshots
    )


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored rows by each range check they fail, such as a high below the low.

    Load validation checks only close, volume and duplicates, so other violations are found here.
    """
    return store.find_range_violations(Tables(spark, data_dir).stock_daily)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely price errors: stored closes more than 25% from their centred rolling median."""
    return store.find_price_outliers(Tables(spark, data_dir).stock_daily)


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's stored history, measured in trading days.

    Moving averages use row-based windows, so a gap extends them beyond their nominal period.
    """
    return store.find_calendar_gaps(Tables(spark, data_dir).stock_daily)


def store_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listed symbol's history as current, lagging, frozen or absent.

    This exposes symbols that were skipped by an otherwise successful run.
    """
    tables = Tables(spark, data_dir)
    return store.check_freshness(tables.stock_daily, tables.universe)


def reconcile_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw batch with the stored bars by key.

    Rows marked as changed are updates that the append-only daily load would discard.
    """
    tables = Tables(spark, data_dir)
    return reconcile.compare_bars(to_bars(tables.raw_bars), tables.stock_daily)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what loading the raw batch would insert for each symbol, without writing anything."""
    tables = Tables(spark, data_dir)
    return reconcile.preview_load(to_bars(tables.raw_bars), tables.stock_daily)


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and keys per snapshot, and cumulative distinct keys.

    Intended for capacity planning, where about 1% error is acceptable to save a shuffle.
    """
    return sketches.estimate_cardinality(_read_feed_bars(spark, data_dir))


def heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers with at least 2% of all feed rows, a sign of a fetch stuck in a loop."""
    return sketches.find_heavy_hitters(Tables(spark, data_dir).feed_bars)


def _read_feed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_to_bars(Tables(spark, data_dir).feed_bars)
