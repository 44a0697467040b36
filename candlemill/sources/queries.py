"""Source queries over the responses and staged files in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import extract
from candlemill.sources.csv_files import parse_lines, select_well_formed_rows
from candlemill.sources.recorded import recorded_fetcher
from candlemill.sources.responses import (
    to_feed_rows,
    extract_delivered_bars,
    get_request_outcomes,
)
from candlemill.sources.tables import RECORDED_ON, Tables


def fetch_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each listed ticker from the recorded quotes and return the request outcomes."""
    universe = Tables(spark, data_dir).universe
    return get_request_outcomes(
        recorded_fetcher(spark, data_dir).fetch_listed(universe, RECORDED_ON)
    )


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, attempt count and last error of each request."""
    return get_request_outcomes(Tables(spark, data_dir).feed_responses)


def fetch_symbol_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars from successful responses, with their symbol and local trade date."""
    return extract_delivered_bars(Tables(spark, data_dir).feed_responses).drop(
        "ticker", "bar_ts"
    )


def scan_symbol_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful responses as feed rows in ingestion order, as a live run reads them."""
    return to_feed_rows(extract_delivered_bars(Tables(spark, data_dir).feed_responses))


def read_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line of the staged CSV files, flagging malformed lines."""
    return parse_lines(Tables(spark, data_dir).raw_csv_lines)


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed lines of the staged CSV files as a raw batch."""
    return select_well_formed_rows(parse_lines(Tables(spark, data_dir).raw_csv_lines))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw batch with the staged CSV batch, keeping duplicates."""
    return extract.union_batches(
        [Tables(spark, data_dir).raw_bars, scan_csv(spark, data_dir)]
    )
