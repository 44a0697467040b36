"""Multi-snapshot jobs: catch-up, its dry run, and the initial backfill.

Running the daily job on each snapshot in order loads every bar from the earliest accepted snapshot
that contains it. This can be computed for all snapshots at once, so the number of feed and history
scans doesn't grow with the snapshot count. Only one validation result per snapshot and the names
of the few skewed tickers are collected to the driver.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    lit,
    row_number,
    when,
)

from candlemill.frames import broadcast_if_small, cached
from candlemill.functions.day_sets import day_block, day_set, without
from candlemill.functions.numbers import sum_or_zero
from candlemill.functions.series import preceding_frame, cumulative_frame
from candlemill.operators.calendar import join_snapshots, snapshot_window
from candlemill.operators.clean import clean, feed_to_bars, is_valid
from candlemill.operators.extract import filter_listed, extract_scheduled_bars
from candlemill.operators.gate import (
    GateReport,
    bad_volumes_after_cleaning,
    gate_reports,
    suspect_rows,
)
from candlemill.operators.indicators import add_indicators, process
from candlemill.operators.keys import DateSpan
from candlemill.plans.load import History, insert_absent
from candlemill.schemas import BARS, KEY
from candlemill.settings import DEFAULTS, Settings
from candlemill.sinks.files import write_csv

log = logging.getLogger(__name__)

# Feed rows per task for in-memory cleaning and enrichment, and the per-ticker skew threshold.
_ROWS_PER_TASK = 250_000
_SKEW_THRESHOLD_ROWS = _ROWS_PER_TASK // 5


@dataclass(frozen=True)
class SnapshotLoadResult:
    """Result of a multi-snapshot load. ``rejected`` maps snapshot ids to rejection reasons."""

    rows_inserted: int
    rejected: dict[int, str]


def catch_up(
    feed: DataFrame,
    snapshots: DataFrame,
    universe: DataFrame,
    history: History,
    backup_dir: str,
    settings: Settings = DEFAULTS,
) -> SnapshotLoadResult:
    """Produce the same history and backup as running the daily job on each snapshot in order.

    Each snapshot is enriched and validated independently, and is rejected in full if it fails.
    """
    bars = _partition_by_symbol(feed, snapshots, universe, settings)
    with cached(process(bars, within=["snapshot_id"])) as batches:
        report_rows = gate_reports(batches, ["snapshot_id"]).collect()
        reports = {row.snapshot_id: GateReport.from_row(row) for row in report_rows}
        rejected = {
            snapshot_id: report.failure
            for snapshot_id, report in reports.items()
            if report.failure
        }
        _log_rejected(rejected)
        accepted_ids = sorted(reports.keys() - rejected.keys())
        if not accepted_ids:
            return SnapshotLoadResult(0, rejected)
        for snapshot_id in accepted_ids:
            batch = batches.filter(col("snapshot_id") == snapshot_id)
            write_csv(batch, backup_dir, ordered=settings.sorted_backup)
        span = DateSpan(
            min(reports[snapshot_id].first_date for snapshot_id in accepted_ids),
            max(reports[snapshot_id].last_date for snapshot_id in accepted_ids),
        )
        row_num = row_number().over(Window.partitionBy(*KEY).orderBy("snapshot_id"))
        earliest_bars = (
            batches.filter(col("snapshot_id").isin(accepted_ids))
            .withColumn("delivery", row_num)
            .filter(col("delivery") == 1)
        )
        return SnapshotLoadResult(insert_absent(earliest_bars, history, span), rejected)


def dry_run(
    feed: DataFrame,
    snapshots: DataFrame,
    universe: DataFrame,
    stored: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each scheduled run's row counts and any failure reason, without loading data.

    ``failure`` is ``no_data`` or ``volume``, the only check that a cleaned batch can fail.
    ``target_rows`` is the history's row count after the run, starting from ``stored``.
    """
    stored_in_span = stored.filter(
        _get_scheduled_span(snapshots, settings).holds_date()
    )
    run_counts = _count_rows_per_run(
        extract_scheduled_bars(feed, snapshots, settings), universe, stored_in_span
    )
    snapshot_counts = snapshots.join(run_counts, "snapshot_id", "left").fillna(0)
    failure = when(col("rows_extracted") == 0, "no_data").when(
        col("rejected"), "volume"
    )
    cumulative_inserts = F.sum("rows_inserted").over(
        cumulative_frame(snapshot_window())
    )
    return snapshot_counts.select(
        "snapshot_id",
        "as_of",
        when(failure.isNull(), "success").otherwise("failed").alias("status"),
        failure.alias("failure"),
        "rows_extracted",
        "rows_cleaned",
        "rows_inserted",
        (stored.agg(F.count("*")).scalar() + cumulative_inserts).alias("target_rows"),
    )


def backfill(
    feed: DataFrame,
    universe: DataFrame,
    history: History,
    settings: Settings = DEFAULTS,
) -> SnapshotLoadResult:
    """Build a history from the full feed archive, with indicators over each symbol's full series.

    Snapshots are merged before deduplication, so any of their valid rows could be stored.
    A snapshot is therefore rejected if any of those rows has a negative volume.
    """
    bars = feed_to_bars(filter_listed(feed, universe), settings.ticker_suffix)
    valid_bars = bars.filter(is_valid() & col("trade_date").isNotNull())
    negative_counts = (
        valid_bars.filter(col("volume") < 0).groupBy("snapshot_id").count()
    )
    rejected = {
        snapshot_id: f"{count} bars have a negative volume"
        for snapshot_id, count in negative_counts.collect()
    }
    _log_rejected(rejected)
    accepted_bars = valid_bars.filter(~col("snapshot_id").isin(list(rejected)))
    batch = add_indicators(clean(accepted_bars.select(*BARS.names, "ingest_seq")))
    return SnapshotLoadResult(
        insert_absent(batch, history, DateSpan.of_feed(feed)), rejected
    )


def _partition_by_symbol(
    feed: DataFrame, snapshots: DataFrame, universe: DataFrame, settings: Settings
) -> DataFrame:
    """Repartition all scheduled runs' listed bars by symbol, scaling partitions with row count.

    Cleaning, indicators, validation and selecting each bar's earliest snapshot all operate per
    symbol, so they share this shuffle. Skewed tickers are deduplicated map-side beforehand;
    otherwise all of a ticker's duplicates would end up in a single task.
    """
    skewed_tickers_agg = collect_list(
        when(col("count") > _SKEW_THRESHOLD_ROWS, col("ticker"))
    )
    row_count, skewed_tickers = (
        feed.groupBy("ticker")
        .count()
        .agg(sum_or_zero("count"), skewed_tickers_agg)
        .first()
    )
    listed_feed = filter_listed(feed, broadcast_if_small(universe, universe.count()))
    scheduled_bars = extract_scheduled_bars(listed_feed, snapshots, settings)
    is_skewed = col("ticker").isin(skewed_tickers)
    bars = scheduled_bars.filter(~is_skewed).drop("ticker")
    if skewed_tickers:
        bars = bars.unionByName(
            clean(scheduled_bars.filter(is_skewed).drop("ticker"), ["snapshot_id"])
        )
    parallelism = feed.sparkSession.sparkContext.defaultParallelism
    return bars.repartition(
        max(math.ceil(row_count / _ROWS_PER_TASK), parallelism), "symbol"
    )


def _count_rows_per_run(
    bars: DataFrame, universe: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count rows per run. Inserts are valid days not in the history or an earlier accepted run."""
    day_blocks = bars.groupBy("snapshot_id", "ticker", "symbol", day_block()).agg(
        F.count("*").alias("rows"), day_set(is_valid()).alias("days")
    )
    volume_failures = bad_volumes_after_cleaning(
        filter_listed(suspect_rows(bars), universe)
    )
    rejected = volume_failures.select("snapshot_id", lit(True).alias("rejected"))
    # Treat the stored history as a run with a null id, which sorts before all other runs.
    stored_blocks = stored.groupBy("symbol", day_block()).agg(day_set().alias("days"))
    symbol_blocks = (
        filter_listed(day_blocks, universe)
        .unionByName(stored_blocks, allowMissingColumns=True)
        .repartition("symbol", "day_block")
        .groupBy("snapshot_id", "symbol", "day_block")
        .agg(F.sum("rows").alias("rows"), bit_or("days").alias("days"))
    )
    run_window = Window.partitionBy("symbol", "day_block").orderBy(
        asc_nulls_first("snapshot_id")
    )
    candidate_days = when(col("rejected"), 0).otherwise(col("days"))
    existing_days = coalesce(
        bit_or(candidate_days).over(preceding_frame(run_window)), lit(0)
    )
    return (
        join_snapshots(symbol_blocks, rejected, "left")
        .withColumn("inserted", without(candidate_days, existing_days))
        .groupBy("snapshot_id")
        .agg(
            F.sum("rows").alias("rows_extracted"),
            F.sum(bit_count("days")).alias("rows_cleaned"),
            F.sum(bit_count("inserted")).alias("rows_inserted"),
            bool_or("rejected").alias("rejected"),
        )
    )


def _get_scheduled_span(snapshots: DataFrame, settings: Settings) -> DateSpan:
    start = add_months(F.min("as_of"), -settings.lookback_months)
    return DateSpan(*snapshots.agg(start, F.max("as_of")).first())


def _log_rejected(rejected: dict[int, str]) -> None:
    for snapshot_id, reason in sorted(rejected.items()):
        log.error("rejected snapshot %d: %s", snapshot_id, reason)
