"""Backfill trading days missing from a history, even those outside the daily lookback window."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, row_number, when

from candlemill.frames import checkpointed
from candlemill.functions.symbols import symbol_of
from candlemill.operators.clean import nullify_nan_prices, is_priced, rename_columns
from candlemill.operators.extract import get_listed_tickers
from candlemill.quality.store import missing_days
from candlemill.schemas import BARS, KEY
from candlemill.settings import DEFAULTS, Settings
from candlemill.sinks.parquet import ParquetHistory
from candlemill.sources.live import Fetcher
from candlemill.sources.responses import extract_delivered_bars, get_request_outcomes

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairResult:
    """Result of a gap repair. ``holes`` has the key and ``outcome`` of every missing day."""

    holes: DataFrame
    rows_inserted: int


def repair_gaps(
    history: ParquetHistory,
    universe: DataFrame,
    fetcher: Fetcher,
    settings: Settings = DEFAULTS,
) -> RepairResult:
    """Fill missing trading days within each symbol's history from a quote source.

    Only listed tickers of symbols with gaps are fetched, each from its first gap to its last.
    A gap gets the first valid bar for its date, ordered by ticker and response position. No other
    bars are stored, and indicators require a rebuild. Each gap's outcome is ``filled``, or else
    ``not_configured`` (no listed ticker), ``fetch_failed`` (one of the symbol's tickers exhausted
    its retries) or ``unavailable``.
    """
    gaps = checkpointed(missing_days(history.read()))
    max_attempts = fetcher.policy.attempts
    symbol = symbol_of("ticker", settings.ticker_suffix).alias("symbol")
    trade_date = col("trade_date")
    date_ranges = gaps.groupBy("symbol").agg(
        F.min(trade_date).alias("start"), F.max(trade_date).alias("end")
    )
    requests = (
        get_listed_tickers(universe)
        .select("ticker", symbol)
        .join(date_ranges, "symbol")
    )
    responses = fetcher.fetch(requests.drop("symbol"))

    row_num = row_number().over(Window.partitionBy(*KEY).orderBy("ticker", "bar_pos"))
    fill_bars = checkpointed(
        rename_columns(extract_delivered_bars(responses, max_attempts, settings))
        .filter(is_priced() & (col("volume") >= 0))
        .join(gaps, list(KEY), "left_semi")
        .withColumn("choice", row_num)
        .filter("choice = 1")
        .select(*BARS.names)
    )
    rows_inserted = fill_bars.count()
    if rows_inserted:
        history.append(nullify_nan_prices(fill_bars))
    log.info("inserted %d rows", rows_inserted)

    any_failed = bool_or(col("outcome") == "failed").alias("failed")
    fetch_status = (
        get_request_outcomes(responses, max_attempts).groupBy(symbol).agg(any_failed)
    )
    outcome = (
        when(isnotnull("close_price"), "filled")
        .when(isnull("failed"), "not_configured")
        .when(col("failed"), "fetch_failed")
        .otherwise("unavailable")
    )
    gap_results = gaps.join(fill_bars, list(KEY), "left").join(
        fetch_status, "symbol", "left"
    )
    return RepairResult(
        gap_results.select(*KEY, outcome.alias("outcome")), rows_inserted
    )
