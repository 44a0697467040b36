"""The daily job: extract, transform, validate and load in one Spark application."""

import datetime as dt
import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from candlemill.errors import EtlError
from candlemill.frames import create_local_dataframe
from candlemill.plans.extract import Extract, extract, extract_live
from candlemill.plans.load import History, load
from candlemill.plans.transform import validated_batch
from candlemill.schemas import DOUBLE, LONG, TEXT, schema_of
from candlemill.settings import DEFAULTS, Settings
from candlemill.sources.live import Fetcher

log = logging.getLogger(__name__)

RUN_REPORT = schema_of(
    status=TEXT,
    rows_extracted=LONG,
    rows_inserted=LONG,
    duration_sec=DOUBLE,
    errors=ArrayType(TEXT),
)


@dataclass
class RunReport:
    """Status and metrics for a run. ``rows_extracted`` is the row count before cleaning."""

    status: str = "failed"
    rows_extracted: int = 0
    rows_inserted: int = 0
    duration_sec: float = 0.0
    errors: list[str] = field(default_factory=list)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a single-row DataFrame that can be appended to a run log table."""
        return create_local_dataframe(spark, [asdict(self)], RUN_REPORT)


class RunFailed(EtlError):
    """Raised when a run fails. ``report`` holds its progress and ``__cause__`` the original error."""

    def __init__(self, report: RunReport):
        super().__init__("; ".join(report.errors))
        self.report = report


def run_daily(
    feed: DataFrame,
    snapshots: DataFrame,
    universe: DataFrame,
    history: History,
    backup_dir: str,
    settings: Settings = DEFAULTS,
    skipped_dir: str | None = None,
) -> RunReport:
    """Load the latest landed snapshot into a history. Idempotent: a rerun inserts no rows.

    Any failure raises :class:`RunFailed`. If the extract is empty or the batch fails validation,
    the backup and history are left unchanged. Tickers with no rows are written to ``skipped_dir``.
    """
    extract_step = partial(extract, feed, snapshots, universe, settings, skipped_dir)
    return _run_pipeline(extract_step, history, backup_dir, settings)


def run_live(
    fetcher: Fetcher,
    universe: DataFrame,
    as_of: dt.date,
    history: History,
    backup_dir: str,
    settings: Settings = DEFAULTS,
    skipped_dir: str | None = None,
) -> RunReport:
    """Like :func:`run_daily`, but fetch the lookback period up to ``as_of`` from a quote source."""
    extract_step = partial(
        extract_live, fetcher, universe, as_of, settings, skipped_dir
    )
    return _run_pipeline(extract_step, history, backup_dir, settings)


def _run_pipeline(
    extract_step: Callable[[], Extract],
    history: History,
    backup_dir: str,
    settings: Settings,
) -> RunReport:
    start_time = time.monotonic()
    report = RunReport()
    try:
        extracted = extract_step()
        report.rows_extracted = extracted.intake.rows
        with validated_batch(extracted.raw, extracted.intake, settings) as (
            batch,
            validation,
        ):
            report.rows_inserted = load(
                batch, history, backup_dir, settings, validation.span
            )
        report.status = "success"
        return report
    except Exception as error:
        report.errors.append(f"{type(error).__name__}: {error}")
        raise RunFailed(report) from error
    finally:
        report.duration_sec = round(time.monotonic() - start_time, 2)
        log.info("%s", report)
