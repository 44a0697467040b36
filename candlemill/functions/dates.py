"""Trade date helpers. Bars use the exchange's local date, regardless of the session time zone."""

import calendar
import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    substring,
    substring_index,
    timestamp_add,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, StringType, TimestampType

from candlemill.functions.numbers import as_column
from candlemill.settings import EXCHANGE_ZONE

_SECONDS_PER_DAY = 86_400


def date_of_text(text: Column | str) -> Column:
    """Parse the ``yyyy-MM-dd`` prefix of a date or timestamp string, or return null if it has none.

    The feed uses exchange time, so the date is taken as written. Parsing the whole of
    ``2025-01-02 00:00:00+07:00`` would give 1 January in any session west of the exchange.
    """
    # The cast alone would also accept "2025", "2025-3-4" and year 0. This runs on every feed row,
    # and checking individual bytes is much cheaper than a regex or date format parsing.
    prefix = substring(as_column(text).cast("binary"), 1, 10)
    first_dash, second_dash, last_digit = (
        substring(prefix, pos, 1) for pos in (5, 8, 10)
    )
    is_iso = (
        (first_dash == b"-") & (second_dash == b"-") & last_digit.between(b"0", b"9")
    )
    return when(is_iso & (prefix >= b"0001"), prefix.cast("string").try_cast("date"))


def to_local_date(timestamp: Column | str, zone: str = EXCHANGE_ZONE) -> Column:
    """Convert a timestamp to its calendar date in the given time zone."""
    local_seconds = unix_seconds(from_utc_timestamp(timestamp, zone))
    return date_from_unix_date(floor(local_seconds / _SECONDS_PER_DAY).cast("int"))


def to_local_timestamp(timestamp: Column | str, zone: str = EXCHANGE_ZONE) -> Column:
    """Convert a timestamp to local time (``timestamp_ntz``) in the given time zone."""
    micros = unix_micros(from_utc_timestamp(timestamp, zone))
    return timestamp_add("MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz"))


def format_local_timestamp(
    timestamp: Column | str, zone: str = EXCHANGE_ZONE
) -> Column:
    """Write an instant as the feed does, like ``2025-03-04 00:00:00+07:00``; null stays null."""
    utc_offset = unix_seconds(from_utc_timestamp(timestamp, zone)) - unix_seconds(
        timestamp
    )
    minutes = floor(F.abs(utc_offset) / 60)
    sign = when(utc_offset < 0, "-").otherwise("+")
    hour, minute = (lpad(part, 2, "0") for part in (floor(minutes / 60), minutes % 60))
    local_time = substring_index(
        to_local_timestamp(timestamp, zone).cast("string"), ".", 1
    )
    return concat(local_time, sign, hour, lit(":"), minute)


def today_in(zone: str = EXCHANGE_ZONE) -> dt.date:
    """Return the current date in the given time zone."""
    return dt.datetime.now(ZoneInfo(zone)).date()


def to_trade_date(
    value: Column | str, data_type: DataType, zone: str = EXCHANGE_ZONE
) -> Column:
    """Convert a string, timestamp, ``timestamp_ntz`` or date column to a trade date."""
    if isinstance(data_type, StringType):
        return date_of_text(value)
    if isinstance(data_type, TimestampType):
        return to_local_date(value, zone)
    return as_column(value).cast("date")


def months_before(day: dt.date, months: int) -> dt.date:
    """Subtract calendar months, clamping to the end of a shorter month like ``add_months``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(
        year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1])
    )
