"""Append a live fetch to the feed archive for use by jobs that read landed snapshots."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType, TimestampNTZType

from candlemill.frames import conform_to_schema, create_local_dataframe
from candlemill.functions.dates import format_local_timestamp, to_local_timestamp
from candlemill.schemas import FEED_BARS, FEED_SNAPSHOTS, LONG, schema_of
from candlemill.settings import DEFAULTS, Settings
from candlemill.sources.responses import (
    MAX_ATTEMPTS,
    extract_delivered_bars,
    add_ingest_seq,
)
from candlemill.sources.tables import Tables
from candlemill.storage import list_visible_names

log = logging.getLogger(__name__)

_RESERVATIONS_TABLE = "feed_reservations"
_RESERVATIONS_SCHEMA = schema_of(
    run_ts=TimestampNTZType(), snapshot_id=LONG, seq_before=LONG, rows=LONG
)


@dataclass(frozen=True)
class LandingResult:
    """Snapshot id and row count of a landed fetch. The id is ``None`` if nothing was added."""

    snapshot_id: int | None = None
    rows_landed: int = 0


def land_snapshot(
    responses: DataFrame,
    archive: Tables,
    settings: Settings = DEFAULTS,
    attempts: int = MAX_ATTEMPTS,
) -> LandingResult:
    """Append fetched bars to ``feed_bars`` and register the snapshot in ``feed_snapshots``.

    A fetch is identified by its local start time, which makes landing idempotent. Its snapshot id
    and ingest sequence range are first reserved in a small, separate table. A retry after a failure
    therefore assigns the same sequence numbers and appends only the missing bars, even if other
    fetches have landed since. The snapshot is registered last, which makes it visible to jobs.
    """
    spark = archive.spark
    zone = settings.exchange_zone
    (run_ts,) = responses.agg(to_local_timestamp(F.min("requested_at"), zone)).first()
    snapshots = _read_or_empty(archive, "feed_snapshots", FEED_SNAPSHOTS).collect()
    if run_ts is None or any(snapshot.run_ts == run_ts for snapshot in snapshots):
        log.info("nothing new to land")
        return LandingResult()

    bars = add_ingest_seq(extract_delivered_bars(responses, attempts, settings))
    reservations = _read_or_empty(
        archive, _RESERVATIONS_TABLE, _RESERVATIONS_SCHEMA
    ).collect()
    reservation = next(
        (row.asDict() for row in reservations if row.run_ts == run_ts), None
    )
    if reservation is None:
        reservation = {
            "run_ts": run_ts,
            "rows": bars.count(),
            **_get_next_ids(archive, snapshots, reservations),
        }
        _append(
            archive,
            _RESERVATIONS_TABLE,
            create_local_dataframe(spark, [reservation], _RESERVATIONS_SCHEMA),
        )

    feed_df = bars.withColumns(
        {
            "ingest_seq": col("ingest_seq") + reservation["seq_before"],
            "snapshot_id": lit(reservation["snapshot_id"]),
            "bar_date": format_local_timestamp("bar_ts", zone),
        }
    )
    in_snapshot = col("snapshot_id") == reservation["snapshot_id"]
    stored = _read_or_empty(archive, "feed_bars", FEED_BARS).filter(in_snapshot)
    missing_bars = conform_to_schema(
        feed_df.join(stored, "ingest_seq", "left_anti"), FEED_BARS
    )
    _append(
        archive,
        "feed_bars",
        missing_bars.hint("rebalance").sortWithinPartitions("ingest_seq"),
    )
    snapshot_df = create_local_dataframe(
        spark, [reservation | {"as_of": run_ts.date()}], FEED_SNAPSHOTS
    )
    _append(archive, "feed_snapshots", snapshot_df)
    log.info(
        "landed %d rows as snapshot %d", reservation["rows"], reservation["snapshot_id"]
    )
    return LandingResult(reservation["snapshot_id"], reservation["rows"])


def _get_next_ids(
    archive: Tables, snapshots: list[Row], reservations: list[Row]
) -> dict[str, int]:
    """Return the next snapshot id and the highest stored or reserved ingest sequence number."""
    bars = _read_or_empty(archive, "feed_bars", FEED_BARS)
    max_stored_id, max_seq = bars.agg(F.max("snapshot_id"), F.max("ingest_seq")).first()
    max_allocated_id = max(
        (row.snapshot_id for row in [*snapshots, *reservations]), default=0
    )
    return {
        "snapshot_id": max(max_stored_id or 0, max_allocated_id) + 1,
        "seq_before": max(
            [max_seq or 0, *(row.seq_before + row.rows for row in reservations)]
        ),
    }


def _read_or_empty(archive: Tables, table: str, schema: StructType) -> DataFrame:
    """Read an archive table, or return an empty DataFrame if nothing has been written yet."""
    if not list_visible_names(archive.spark, archive.path(table)):
        return create_local_dataframe(archive.spark, [], schema)
    return archive.read(table, schema)


def _append(archive: Tables, table: str, rows: DataFrame) -> None:
    rows.write.parquet(archive.path(table), mode="append")
