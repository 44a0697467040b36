"""Tables with one row per trading day or per scheduled run.

Their size depends on the calendar (about 250 rows a year) rather than on the number of symbols, so
they are safe to sort in a single partition and to broadcast.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, row_number


def date_window() -> WindowSpec:
    """Return an unpartitioned window for a table already reduced to one row per date."""
    return Window.orderBy("trade_date")


def build_market_calendar(bars: DataFrame) -> DataFrame:
    """Return the distinct trade dates, numbered from 1 as ``day_no``. Expects non-null dates."""
    days = bars.select("trade_date").distinct()
    return days.withColumn("day_no", row_number().over(date_window()))


def join_days(df: DataFrame, days: DataFrame, on: str = "trade_date") -> DataFrame:
    """Left join a table with one row per date, broadcasting it to avoid shuffling ``df``."""
    return df.join(broadcast(days), on, "left")


def snapshot_window() -> WindowSpec:
    """Return an unpartitioned window for a table already reduced to one row per snapshot."""
    return Window.orderBy("snapshot_id")


def join_snapshots(
    df: DataFrame, snapshots: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast join a table with one row per snapshot. A shuffle would put each in a single task."""
    return df.join(broadcast(snapshots), "snapshot_id", how)
