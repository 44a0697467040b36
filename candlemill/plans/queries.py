"""Entry points that run the jobs on the tables in a data directory.

The directory is never modified. Load jobs write to a copy of ``stock_daily`` in the shared working
directory, and their output is read back and returned.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.errors import ExtractError, ValidationError
from candlemill.frames import cached, checkpointed, create_local_dataframe
from candlemill.functions.numbers import finite_or_null
from candlemill.operators.calendar import join_snapshots
from candlemill.operators.clean import has_key
from candlemill.operators.indicators import process
from candlemill.plans import corrections, indicators, snapshots, staged
from candlemill.plans.archive import land_snapshot
from candlemill.plans.daily import RunFailed, run_daily
from candlemill.plans.gaps import repair_gaps
from candlemill.schemas import (
    BARS,
    FEED_BARS,
    HISTORY,
    KEY,
    PRICES,
    PROCESSED_BARS,
    RAW_BARS,
)
from candlemill.settings import Settings
from candlemill.sinks.database import trial_database
from candlemill.sinks.files import read_csv, read_stage
from candlemill.sinks.parquet import ParquetHistory, create_working_copy
from candlemill.sources.recorded import recorded_fetcher
from candlemill.sources.tables import RECORDED_ON, Tables
from candlemill.storage import unique_shared_path, scratch_folder

log = logging.getLogger(__name__)

# A failed scheduled extract is retried from scratch up to three times.
_EXTRACT_RUNS = 4


def extract_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the latest snapshot's raw bars, or no rows if the extract fails."""
    tables = Tables(spark, data_dir)
    raw_dir = unique_shared_path(spark, "raw")
    try:
        staged.extract_task(
            tables.feed_bars, tables.feed_snapshots, tables.universe, raw_dir
        )
    except ExtractError as error:
        log.error("the extract failed: %s", error)
        return create_local_dataframe(spark, [], RAW_BARS)
    return read_stage(spark, raw_dir, RAW_BARS)


def transform_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the staged raw CSV files and return the output, or no rows if validation fails."""
    processed_dir = unique_shared_path(spark, "processed")
    try:
        staged.transform_csv_task(Tables(spark, data_dir).raw_csv_lines, processed_dir)
    except ValidationError as error:
        log.error("the transform failed: %s", error)
        return create_local_dataframe(spark, [], PROCESSED_BARS)
    return read_csv(spark, processed_dir)


def run_daily_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the latest snapshot and return its report, even if the run fails."""
    tables = Tables(spark, data_dir)
    history = create_working_copy(tables.stock_daily)
    backup_dir = unique_shared_path(spark, "backup")
    try:
        report = run_daily(
            tables.feed_bars,
            tables.feed_snapshots,
            tables.universe,
            history,
            backup_dir,
        )
    except RunFailed as error:
        log.error("the run failed: %s", error)
        report = error.report
    return report.to_frame(spark)


def run_staged_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract and transform tasks, then the load twice, and return the full history."""
    tables = Tables(spark, data_dir)
    history = create_working_copy(tables.stock_daily)
    backup_dir = unique_shared_path(spark, "backup")
    with scratch_folder(spark) as staging_dir:
        raw_dir = f"{staging_dir}/raw"
        processed_dir = f"{staging_dir}/processed"
        try:
            staged.extract_task(
                tables.feed_bars, tables.feed_snapshots, tables.universe, raw_dir
            )
            staged.transform_task(spark, raw_dir, processed_dir)
        except (ExtractError, ValidationError) as error:
            log.error("nothing is loaded: %s", error)
        else:
            staged.load_task(spark, processed_dir, history, backup_dir)
            staged.load_task(spark, processed_dir, history, backup_dir)
    return history.read()


def run_live_staged_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the staged ETL loads from six months of recorded quotes; empty on failure."""
    tables = Tables(spark, data_dir)
    settings = Settings(lookback_months=6)
    raw_dir = unique_shared_path(spark, "raw")
    processed_dir = unique_shared_path(spark, "processed")
    try:
        for fetch_no in range(1, _EXTRACT_RUNS + 1):
            fetcher = recorded_fetcher(spark, data_dir, fetch_no)
            try:
                staged.extract_live_task(
                    fetcher, tables.universe, RECORDED_ON, raw_dir, settings
                )
                break
            except ExtractError as error:
                if fetch_no == _EXTRACT_RUNS:
                    raise
                log.warning("extract %d failed and is run again: %s", fetch_no, error)
        staged.transform_task(spark, raw_dir, processed_dir, settings)
    except (ExtractError, ValidationError) as error:
        log.error("nothing is loaded: %s", error)
        return create_local_dataframe(spark, [], HISTORY)
    history = create_working_copy(tables.stock_daily)
    staged.load_task(
        spark, processed_dir, history, unique_shared_path(spark, "backup"), settings
    )
    return _read_loaded_rows(history.read())


def land_feed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the fetched responses twice in a copy of the feed archive and return the added rows."""
    tables = Tables(spark, data_dir)
    archive_copy = Tables(spark, unique_shared_path(spark, "archive"))
    tables.feed_bars.write.parquet(archive_copy.path("feed_bars"))
    tables.feed_snapshots.write.parquet(archive_copy.path("feed_snapshots"))
    results = [land_snapshot(tables.feed_responses, archive_copy) for _ in range(2)]
    is_new = col("snapshot_id").isin([result.snapshot_id for result in results])
    new_bars = join_snapshots(
        archive_copy.feed_bars.filter(is_new), archive_copy.feed_snapshots
    )
    return new_bars.select(*FEED_BARS.names, "as_of", "run_ts")


def repair_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetch each symbol's missing trading days and return their outcomes and any filled bars."""
    tables = Tables(spark, data_dir)
    history = create_working_copy(tables.stock_daily, BARS)
    repair_result = repair_gaps(
        history, tables.universe, recorded_fetcher(spark, data_dir)
    )
    return repair_result.holes.join(history.read(), list(KEY), "left")


def replay_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the schedule in order and report each run's row counts and any failure reason."""
    tables = Tables(spark, data_dir)
    return snapshots.dry_run(
        tables.feed_bars, tables.feed_snapshots, tables.universe, tables.stock_daily
    )


def backfill_new_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a new history from the full feed archive."""
    tables = Tables(spark, data_dir)
    history = ParquetHistory(spark, unique_shared_path(spark, "history"))
    snapshots.backfill(tables.feed_bars, tables.universe, history)
    return history.read()


def rebuild_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars with indicators recomputed over each symbol's full history."""
    target = ParquetHistory(spark, unique_shared_path(spark, "history"))
    indicators.rebuild(Tables(spark, data_dir).stock_daily, target)
    return target.read()


def append_with_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the raw batch's new bars, using stored bars for indicator warm-up."""
    tables = Tables(spark, data_dir)
    history = create_working_copy(tables.stock_daily)
    indicators.append_incremental(tables.raw_bars, history)
    return _read_loaded_rows(history.read())


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest bars and return the full history with each row's outcome."""
    tables = Tables(spark, data_dir)
    history = create_working_copy(tables.stock_daily, BARS)
    merge_result = corrections.merge_latest(tables.feed_bars, history)
    return merge_result.label(history.read())


def _read_loaded_rows(working_copy: DataFrame) -> DataFrame:
    """Return the rows that loads added to a working copy. Only those have a non-null signal."""
    return working_copy.filter(col("signal").isNotNull())
