"""Upsert the corrections that the insert-only daily load ignores."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, max_by, struct, when, year

from candlemill.frames import materialize
from candlemill.operators.clean import (
    nullify_nan_prices,
    feed_to_bars,
    is_priced,
    deduplicate_bars,
)
from candlemill.operators.keys import DateSpan, new_rows
from candlemill.schemas import BARS, CLEAN_BARS, KEY, VALUES
from candlemill.settings import DEFAULTS, Settings
from candlemill.sinks.parquet import ParquetHistory
from candlemill.storage import unique_shared_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeResult:
    """Result of a merge. ``changes`` holds the new values and ``outcome`` for each changed key."""

    changes: DataFrame
    span: DateSpan
    inserted: int
    updated: int

    def label(self, stored: DataFrame) -> DataFrame:
        """Add ``outcome`` to all rows of the merged history, joining only the changed date range."""
        in_span = self.span.holds_date()
        labeled_df = stored.filter(in_span).join(
            self.changes.select(*KEY, "outcome"), list(KEY), "left"
        )
        remaining_df = stored.filter(~in_span | col("trade_date").isNull())
        return labeled_df.unionByName(remaining_df, allowMissingColumns=True).fillna(
            {"outcome": "unchanged"}
        )


def get_latest_versions(bars: DataFrame) -> DataFrame:
    """Return each key's first valid row from the latest snapshot that has one.

    Two aggregations on numeric columns allow hash aggregation, whereas a single aggregation on a
    struct would sort the whole feed.
    """
    valid_bars = bars.filter(is_priced() & (col("volume") >= 0))
    versions = deduplicate_bars(
        valid_bars.select(*CLEAN_BARS.names), ["snapshot_id", *KEY]
    )
    latest_values = (max_by(name, "snapshot_id").alias(name) for name in VALUES)
    return nullify_nan_prices(versions.groupBy(*KEY).agg(*latest_values))


def find_changes(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Return new and changed bars, with ``outcome`` set to ``inserted`` or ``updated``."""
    stored_values = stored.select(*KEY, struct(*VALUES).alias("before"))
    outcome = when(col("before").isNull(), "inserted").otherwise("updated")
    return (
        latest.join(stored_values, list(KEY), "left")
        .filter(~struct(*VALUES).eqNullSafe(col("before")))
        .select(*BARS.names, outcome.alias("outcome"))
    )


def merge_latest(
    feed: DataFrame, history: ParquetHistory, settings: Settings = DEFAULTS
) -> MergeResult:
    """Upsert the latest version of every bar in the feed into a history.

    Affected year partitions are rewritten and published together, so the merge is atomic even if
    interrupted. Until the indicators are rebuilt, they are null on changed rows and stale on
    subsequent bars.
    """
    latest = get_latest_versions(feed_to_bars(feed, settings.ticker_suffix))
    stored = history.read(DateSpan.of_feed(feed))
    changes = materialize(
        find_changes(latest, stored), unique_shared_path(history.spark, "changes")
    )
    years, min_date, max_date, inserted, updated = changes.agg(
        collect_set(year("trade_date")),
        F.min("trade_date"),
        F.max("trade_date"),
        count_if(col("outcome") == "inserted"),
        count_if(col("outcome") == "updated"),
    ).first()
    span = DateSpan(min_date, max_date)
    if inserted or updated:
        unchanged = new_rows(history.read_years(years), changes)
        history.replace_years(unchanged.unionByName(changes, allowMissingColumns=True))
    log.info("inserted %d rows and updated %d", inserted, updated)
    return MergeResult(changes, span, inserted, updated)
