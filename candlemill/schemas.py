"""Explicit schemas for every table and stage. This library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()

KEY = ("symbol", "trade_date")
PRICES = ("open_price", "high_price", "low_price", "close_price")
VALUES = (*PRICES, "volume")
RAW_PRICES = ("bar_open", "bar_high", "bar_low", "bar_close")
RAW_VALUES = (*RAW_PRICES, "bar_volume")


def schema_of(**fields: DataType) -> StructType:
    """Build a schema of nullable fields; unlike a DDL string, this needs no active session."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_RAW_VALUE_TYPES = {**dict.fromkeys(RAW_PRICES, DOUBLE), "bar_volume": LONG}
_VALUE_TYPES = {**dict.fromkeys(PRICES, DOUBLE), "volume": LONG}
_INDICATOR_TYPES = {
    **dict.fromkeys(("pct_change", "ma5", "ma20", "vol_ma5"), DOUBLE),
    "signal": TEXT,
}

UNIVERSE = schema_of(ticker=TEXT)

FEED_SNAPSHOTS = schema_of(snapshot_id=LONG, as_of=DATE, run_ts=TimestampNTZType())

FEED_BARS = schema_of(
    ingest_seq=LONG,
    snapshot_id=LONG,
    ticker=TEXT,
    bar_date=TEXT,
    **_RAW_VALUE_TYPES,
    dividends=DOUBLE,
    stock_splits=DOUBLE,
)

FEED_RESPONSES = schema_of(
    response_id=LONG,
    request_id=LONG,
    ticker=TEXT,
    requested_at=TimestampType(),
    error_text=TEXT,
    bars=ArrayType(schema_of(bar_ts=TimestampType(), **_RAW_VALUE_TYPES)),
)

QUOTE_BARS = schema_of(
    quote_id=LONG, ticker=TEXT, bar_ts=TimestampType(), **_RAW_VALUE_TYPES
)

QUOTE_FAULTS = schema_of(
    fault_id=LONG,
    ticker=TEXT,
    fetch_no=IntegerType(),
    attempt_no=IntegerType(),
    error_text=TEXT,
)

RAW_BARS = schema_of(ingest_seq=LONG, bar_date=TEXT, **_RAW_VALUE_TYPES, symbol=TEXT)

RAW_CSV_LINES = schema_of(line_id=LONG, file_name=TEXT, line_text=TEXT)

PROCESSED_BARS = schema_of(
    trade_date=DATE,
    **_VALUE_TYPES,
    symbol=TEXT,
    **_INDICATOR_TYPES,
    loaded_at=TimestampNTZType(),
)

BARS = schema_of(symbol=TEXT, trade_date=DATE, **_VALUE_TYPES)

CLEAN_BARS = schema_of(
    symbol=TEXT, trade_date=DATE, **_VALUE_TYPES, ingest_seq=LONG, snapshot_id=LONG
)

HISTORY = schema_of(symbol=TEXT, trade_date=DATE, **_VALUE_TYPES, **_INDICATOR_TYPES)
