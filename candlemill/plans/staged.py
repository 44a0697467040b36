"""The daily job as three scheduler tasks that communicate only through staging directories.

Each task can be rerun independently. Stages are typed Parquet, so dates, volumes and ingestion
order are preserved between tasks and a repeated load recognises the keys it already stored. Each
task also has a CSV variant for exchanging batches with other programs.
"""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from candlemill.frames import cached
from candlemill.functions.numbers import is_missing
from candlemill.operators.gate import validate
from candlemill.plans.extract import Intake, extract, extract_live
from candlemill.plans.load import History, insert_absent, load
from candlemill.plans.transform import validated_batch
from candlemill.schemas import PROCESSED_BARS, RAW_BARS
from candlemill.settings import DEFAULTS, Settings
from candlemill.sinks.files import read_stage, write_csv, write_raw_csv, write_stage
from candlemill.sources.csv_files import (
    parse_lines,
    read_processed,
    select_well_formed_rows,
)
from candlemill.sources.live import Fetcher

log = logging.getLogger(__name__)


def get_skipped_dir(output_dir: str) -> str:
    """Return the directory that lists the skipped tickers for a raw stage or backup."""
    return f"{output_dir.rstrip('/')}-skipped"


def extract_task(
    feed: DataFrame,
    snapshots: DataFrame,
    universe: DataFrame,
    raw_dir: str,
    settings: Settings = DEFAULTS,
) -> int:
    """Stage the latest snapshot's raw batch and return its row count. Empty ones aren't written."""
    extracted = extract(feed, snapshots, universe, settings, get_skipped_dir(raw_dir))
    write_stage(extracted.raw, raw_dir)
    return extracted.intake.rows


def extract_live_task(
    fetcher: Fetcher,
    universe: DataFrame,
    as_of: dt.date,
    raw_dir: str,
    settings: Settings = DEFAULTS,
) -> int:
    """Stage a raw batch from a quote source. Nothing is staged if a ticker exhausts its retries."""
    extracted = extract_live(
        fetcher, universe, as_of, settings, get_skipped_dir(raw_dir)
    )
    write_stage(extracted.raw, raw_dir)
    return extracted.intake.rows


def transform_task(
    spark: SparkSession, raw_dir: str, processed_dir: str, settings: Settings = DEFAULTS
) -> int:
    """Transform the raw stage, write it if it passes validation, and return the row count."""
    raw = read_stage(spark, raw_dir, RAW_BARS)
    with validated_batch(raw, Intake.of(raw), settings) as (batch, report):
        write_stage(batch, processed_dir)
    return report.row_count


def load_task(
    spark: SparkSession,
    processed_dir: str,
    history: History,
    backup_dir: str,
    settings: Settings = DEFAULTS,
) -> int:
    """Load the processed stage and return the number of rows inserted.

    Rerun this task to resume a partial load. The keys already in the history are the only
    progress state it needs.
    """
    return load(
        read_stage(spark, processed_dir, PROCESSED_BARS), history, backup_dir, settings
    )


def extract_csv_task(
    feed: DataFrame,
    snapshots: DataFrame,
    universe: DataFrame,
    raw_dir: str,
    settings: Settings = DEFAULTS,
) -> int:
    """Stage the latest snapshot's raw batch as CSV files and return its row count."""
    extracted = extract(feed, snapshots, universe, settings, get_skipped_dir(raw_dir))
    write_raw_csv(extracted.raw, raw_dir)
    return extracted.intake.rows


def transform_csv_task(
    lines: DataFrame, processed_dir: str, settings: Settings = DEFAULTS
) -> tuple[int, int]:
    """Transform raw CSV lines into processed CSV files.

    Lines that don't match the raw schema are skipped. Returns the number of rows written and
    the number of malformed lines skipped.
    """
    is_well_formed = col("well_formed")
    with cached(parse_lines(lines)) as parsed:
        row_count, missing_closes, malformed_count, first_malformed_line = parsed.agg(
            count_if(is_well_formed),
            count_if(is_well_formed & is_missing("bar_close")),
            count_if(~is_well_formed),
            F.min(when(~is_well_formed, col("line_id"))),
        ).first()
        if malformed_count:
            log.warning(
                "set aside %d malformed lines, from line %d on",
                malformed_count,
                first_malformed_line,
            )
        input_stats = Intake(row_count, missing_closes)
        with validated_batch(
            select_well_formed_rows(parsed), input_stats, settings
        ) as (batch, report):
            write_csv(batch, processed_dir)
    return report.row_count, malformed_count


def load_csv_task(spark: SparkSession, path: str, history: History) -> int:
    """Load processed CSV files, such as a backup, and return the number of rows inserted.

    The files may come from another system or have been edited by hand, so they are validated first.
    """
    with cached(read_processed(spark, path)) as batch:
        return insert_absent(batch, history, validate(batch).span)
