"""Readers for the landed tables in a data folder."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.sinks.parquet import ParquetHistory

# The date a data folder's quotes were recorded, and therefore the end date when fetching them.
RECORDED_ON = dt.date(2025, 6, 9)


@dataclass(frozen=True)
class Tables:
    """Reads ``<data_dir>/<table>.parquet``, a file or a folder, with its declared schema."""

    spark: SparkSession
    data_dir: str

    @property
    def universe(self) -> DataFrame:
        """The manually maintained list of tickers to extract, including duplicates and nulls."""
        return self.read("universe", schemas.UNIVERSE)

    @property
    def feed_snapshots(self) -> DataFrame:
        """One row per scheduled fetch."""
        return self.read("feed_snapshots", schemas.FEED_SNAPSHOTS)

    @property
    def feed_bars(self) -> DataFrame:
        """All rows returned by the scheduled fetches. Snapshots overlap almost entirely."""
        return self.read("feed_bars", schemas.FEED_BARS)

    @property
    def feed_responses(self) -> DataFrame:
        """The quote source's responses from one run, one row per attempt."""
        return self.read("feed_responses", schemas.FEED_RESPONSES)

    @property
    def quote_bars(self) -> DataFrame:
        """The bars available from the quote source on the recording date."""
        return self.read("quote_bars", schemas.QUOTE_BARS)

    @property
    def quote_faults(self) -> DataFrame:
        """The quote source calls that raised an error or returned an empty response."""
        return self.read("quote_faults", schemas.QUOTE_FAULTS)

    @property
    def raw_bars(self) -> DataFrame:
        """One extracted batch, not yet cleaned."""
        return self.read("raw_bars", schemas.RAW_BARS)

    @property
    def raw_csv_lines(self) -> DataFrame:
        """The lines of a raw batch that was staged as CSV files."""
        return self.read("raw_csv_lines", schemas.RAW_CSV_LINES)

    @property
    def stock_daily(self) -> DataFrame:
        """The stored bars, one row per symbol and date, without their indicators.

        The path may contain plain Parquet or a :class:`ParquetHistory` maintained by the jobs.
        """
        history = ParquetHistory(self.spark, self.path("stock_daily"), schemas.BARS)
        if history.exists():
            return history.read()
        return self.read("stock_daily", schemas.BARS)

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table from the data folder with the given schema."""
        return self.spark.read.schema(schema).parquet(self.path(table))

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{table}.parquet"
