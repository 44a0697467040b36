"""Convert the feed's tickers to the symbols used in the stored history."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace

from candlemill.settings import TICKER_SUFFIX


def symbol_of(ticker: Column | str, suffix: str = TICKER_SUFFIX) -> Column:
    """Remove every literal occurrence of the exchange suffix, preserving case and whitespace."""
    return replace(ticker, lit(suffix), lit(""))
