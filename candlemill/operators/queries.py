"""Run individual steps of the daily job against a data directory to inspect their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.functions import numbers
from candlemill.functions.dates import date_of_text
from candlemill.functions.symbols import symbol_of
from candlemill.operators import clean, extract, indicators, keys, ordering
from candlemill.schemas import HISTORY, KEY, RAW_PRICES
from candlemill.sources.tables import Tables


def scan_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows for listed tickers across all snapshots."""
    tables = Tables(spark, data_dir)
    return extract.filter_listed(tables.feed_bars, tables.universe)


def scan_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's rows within its three-month lookback period, for all tickers."""
    tables = Tables(spark, data_dir)
    return extract.filter_latest_period(tables.feed_bars, tables.feed_snapshots)


def project_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the feed to its ingest sequence, date, prices, volume and symbol."""
    return extract.project_raw(Tables(spark, data_dir).feed_bars)


def normalize_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct ticker in the feed to its normalized symbol."""
    tickers = Tables(spark, data_dir).feed_bars.select("ticker").distinct()
    return tickers.withColumn("symbol", symbol_of("ticker"))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw batch columns to match the history schema."""
    return clean.rename_columns(Tables(spark, data_dir).raw_bars)


def to_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's date string into a trade date."""
    raw = Tables(spark, data_dir).raw_bars
    return raw.select(
        "ingest_seq", "bar_date", date_of_text("bar_date").alias("trade_date")
    )


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round raw prices to two decimals with the same half-even rounding as the indicators."""
    rounded_cols = [numbers.round_half_even(name).alias(name) for name in RAW_PRICES]
    return Tables(spark, data_dir).raw_bars.select("ingest_seq", *rounded_cols)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows with a missing close price or volume."""
    return clean.drop_missing(_read_batch_bars(spark, data_dir))


def filter_positive_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a positive close price."""
    return clean.filter_positive_close(_read_batch_bars(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows by symbol and date, keeping the first ingested row even if invalid."""
    return clean.deduplicate_bars(_read_batch_bars(spark, data_dir))


def stamp_loaded_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add this run's ``loaded_at`` timestamp to the cleaned batch."""
    return indicators.add_loaded_at(clean.clean(_read_batch_bars(spark, data_dir)))


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned bar's percent change from the symbol's previous close."""
    return _process_raw_batch(spark, data_dir).select(*KEY, "close_price", "pct_change")


def ma5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-bar moving average of the close price for each cleaned bar."""
    return _process_raw_batch(spark, data_dir).select(*KEY, "close_price", "ma5")


def ma20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20-bar moving average of the close price for each cleaned bar."""
    return _process_raw_batch(spark, data_dir).select(*KEY, "close_price", "ma20")


def vol_ma5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-bar moving average of volume for each cleaned bar."""
    return _process_raw_batch(spark, data_dir).select(*KEY, "volume", "vol_ma5")


def ma_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned bar's signal and the two moving averages it is derived from."""
    return _process_raw_batch(spark, data_dir).select(*KEY, "ma5", "ma20", "signal")


def sort_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the cleaned batch by symbol and date, with nulls last."""
    return ordering.sort_bars(clean.clean(_read_batch_bars(spark, data_dir)))


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null symbols in the cleaned batch, sorted."""
    valid_df = _read_batch_bars(spark, data_dir).filter(
        clean.is_valid() & col("symbol").isNotNull()
    )
    return valid_df.select("symbol").distinct().orderBy("symbol")


def project_load_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the processed batch to the twelve columns of the history schema."""
    return _process_raw_batch(spark, data_dir).select(*HISTORY.names)


def scan_existing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol and date of every stored bar."""
    return Tables(spark, data_dir).stock_daily.select(*KEY)


def mark_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned batch with a flag indicating whether each key is already stored."""
    batch = clean.clean(_read_batch_bars(spark, data_dir))
    return keys.mark_existing(batch, _read_stored_in_batch_span(spark, data_dir))


def anti_join_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that loading the processed batch would insert."""
    batch = project_load_columns(spark, data_dir)
    return keys.new_rows(batch, _read_stored_in_batch_span(spark, data_dir))


def _read_batch_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.to_bars(Tables(spark, data_dir).raw_bars)


def _process_raw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.process(Tables(spark, data_dir).raw_bars)


def _read_stored_in_batch_span(spark: SparkSession, data_dir: str) -> DataFrame:
    span = keys.DateSpan.of(_read_batch_bars(spark, data_dir))
    return Tables(spark, data_dir).stock_daily.filter(span.holds_date())
