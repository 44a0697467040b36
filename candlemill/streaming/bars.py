"""Streaming writers that incrementally update bar tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from candlemill.operators.clean import clean, feed_to_bars, deduplicate_bars
from candlemill.operators.keys import DateSpan, join_null_safe
from candlemill.plans.load import History
from candlemill.plans.snapshots import catch_up
from candlemill.schemas import CLEAN_BARS, KEY
from candlemill.settings import DEFAULTS, Settings
from candlemill.sinks.parquet import ParquetHistory
from candlemill.sources.tables import Tables


def build_snapshot_writer(
    feed_df: DataFrame,
    tables: Tables,
    history: History,
    backup_dir: str,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Build a writer that applies the daily load to an ordered stream of complete snapshots.

    The schedule and ticker list are reloaded from ``tables`` for each micro-batch because both
    change while the query runs; snapshots not yet in the schedule are ignored. Each snapshot
    includes its own warm-up bars, so the history table is the only state.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        catch_up(
            batch_df,
            tables.feed_snapshots,
            tables.universe,
            history,
            backup_dir,
            settings,
        )

    return feed_df.writeStream.foreachBatch(load_batch)


@dataclass(frozen=True)
class CleanBarsTable:
    """An append-only, merge-on-read table of the first valid feed row per key.

    A late row with a lower ``ingest_seq`` is appended alongside the row it supersedes, and reads
    deduplicate them. Write volume is proportional to the change, regardless of arrival order.
    """

    spark: SparkSession
    path: str

    @property
    def log(self) -> ParquetHistory:
        """The underlying log, including rows superseded since the last :meth:`compact`."""
        return ParquetHistory(self.spark, self.path, CLEAN_BARS)

    def read(self, span: DateSpan | None = None) -> DataFrame:
        """Return one row per key, optionally filtered to a date range."""
        return deduplicate_bars(self.log.read(span))

    def add(self, feed_df: DataFrame, settings: Settings = DEFAULTS) -> None:
        """Idempotently append rows with a new key or a lower ``ingest_seq`` than the stored row."""
        bars_df = clean(
            feed_to_bars(feed_df, settings.ticker_suffix).select(*CLEAN_BARS.names)
        )
        stored_df = self.read(DateSpan.of_feed(feed_df)).select(
            *KEY, col("ingest_seq").alias("stored")
        )
        is_new_or_earlier = col("stored").isNull() | (col("ingest_seq") < col("stored"))
        self.log.append(
            join_null_safe(bars_df, stored_df, KEY, "left").filter(is_new_or_earlier)
        )

    def compact(self) -> None:
        """Rewrite year partitions with superseded rows. Run only while the stream is stopped."""
        duplicates_df = self.log.read().groupBy(*KEY).count().filter("count > 1")
        years = [
            year
            for (year,) in duplicates_df.select(F.year("trade_date"))
            .distinct()
            .collect()
        ]
        if years:
            self.log.replace_years(deduplicate_bars(self.log.read_years(years)))


def build_clean_bars_writer(
    feed_df: DataFrame, table: CleanBarsTable, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Build a writer that keeps the first valid feed row per key, regardless of arrival order.

    The target table serves as the state, since a state store would hold a second copy of every bar.
    """
    return feed_df.writeStream.foreachBatch(
        lambda batch_df, _batch_id: table.add(batch_df, settings)
    )
