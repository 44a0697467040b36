"""Helpers for building small test inputs. All prices are synthetic."""

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.frames import create_local_dataframe


def day(offset: int) -> dt.date:
    """Return the date ``offset`` days after 1 January 2025."""
    return dt.date(2025, 1, 1) + dt.timedelta(days=int(offset))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    return create_local_dataframe(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def stored(
    spark: SparkSession, closes: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Build a history of daily bars starting at day 0. A ``None`` close skips that day."""
    rows = [
        (symbol, day(offset), *[float(close)] * 4, 100)
        for symbol, series in closes.items()
        for offset, close in enumerate(series)
        if close is not None
    ]
    return make_df(spark, schemas.BARS, rows)


def raw(spark: SparkSession, bars: Iterable[tuple]) -> DataFrame:
    """Build a raw batch from (symbol, day offset, close, volume), in ingestion order."""
    rows = [
        (seq, _format_bar_date(offset), close, close, close, close, volume, symbol)
        for seq, (symbol, offset, close, volume) in enumerate(bars)
    ]
    return make_df(spark, schemas.RAW_BARS, rows)


def make_feed(spark: SparkSession, bars: Iterable[tuple]) -> DataFrame:
    """Build feed rows from (snapshot, ticker, day offset, close, volume), in ingestion order."""
    rows = [
        (
            seq,
            snapshot,
            ticker,
            _format_bar_date(offset),
            close,
            close,
            close,
            close,
            volume,
            0.0,
            0.0,
        )
        for seq, (snapshot, ticker, offset, close, volume) in enumerate(bars)
    ]
    return make_df(spark, schemas.FEED_BARS, rows)


def make_schedule(
    spark: SparkSession, days_by_snapshot: Mapping[int, int]
) -> DataFrame:
    return make_df(
        spark,
        schemas.FEED_SNAPSHOTS,
        ((s, day(n)) for s, n in days_by_snapshot.items()),
    )


def universe(spark: SparkSession, *tickers: str | None) -> DataFrame:
    return make_df(spark, schemas.UNIVERSE, ((ticker,) for ticker in tickers))


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns sorted by symbol and date: scalars for one column, tuples for several."""
    rows = df.orderBy("symbol", "trade_date").select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def get_file_mtimes(root_dir: str) -> dict[Path, int]:
    """Return the modification time of every file under ``root_dir``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def _format_bar_date(offset: int | None) -> str | None:
    return None if offset is None else f"{day(offset)} 00:00:00+07:00"
