"""Revisions to feed data across snapshots.

All functions take uncleaned feed bars and deduplicate them by snapshot and key before applying any
window function, so a window partitioned by key holds at most one row per run.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_diff,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
)

from candlemill.functions.series import full_partition_frame, preceding_frame
from candlemill.operators.calendar import join_snapshots
from candlemill.operators.clean import clean, has_key, is_valid, filter_priced_bars
from candlemill.operators.indicators import add_indicators
from candlemill.schemas import KEY


def build_version_history(bars: DataFrame) -> DataFrame:
    """Return every bar version, valid from ``from_snapshot`` up to ``to_snapshot`` (exclusive).

    A version starts when close or volume differs from the key's previous delivery. A snapshot that
    omits the key does not end its version. The current version has a null ``to_snapshot``.
    """
    window = _revision_window()
    values = struct("close_price", "volume")
    version_starts = (
        clean(bars.filter(has_key()), within=["snapshot_id"])
        .withColumns(
            {
                "delivery": row_number().over(window),
                "deliveries": count("*").over(full_partition_frame(window)),
                "repeats": values.eqNullSafe(lag(values).over(window)),
            }
        )
        .filter(~col("repeats"))
    )
    next_start = coalesce(lead("delivery").over(window), col("deliveries") + 1)
    return version_starts.select(
        *KEY,
        row_number().over(window).alias("version_no"),
        "close_price",
        "volume",
        col("snapshot_id").alias("from_snapshot"),
        lead("snapshot_id").over(window).alias("to_snapshot"),
        (next_start - col("delivery")).alias("times_seen"),
    )


def find_repainted_signals(bars: DataFrame) -> DataFrame:
    """Find bars whose signal differs across the snapshots in which their ``ma20`` is not null."""
    # Partition by symbol once for the moving averages, the comparison and the final aggregation.
    cleaned = clean(filter_priced_bars(bars), within=["snapshot_id"]).repartition(
        "symbol"
    )
    signals = add_indicators(cleaned, within=["snapshot_id"]).filter(
        col("ma20").isNotNull()
    )
    window = _revision_window()
    signal_changes = signals.select(
        *KEY,
        "snapshot_id",
        "signal",
        lag("signal").over(window).alias("previous"),
        count("*").over(full_partition_frame(window)).alias("snapshots"),
    ).filter(col("signal") != col("previous"))
    return signal_changes.groupBy(*KEY).agg(
        min_by("previous", "snapshot_id").alias("first_signal"),
        max_by("signal", "snapshot_id").alias("last_signal"),
        F.max("snapshots").alias("snapshots"),
        count("*").alias("flips"),
    )


def find_late_arrivals(bars: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find bars that first arrived after a snapshot containing a later date for the same symbol.

    ``overtaken_in`` is the first such snapshot, and ``delay_days`` is the bar's age on arrival.
    """
    first_arrivals = (
        join_snapshots(bars.filter(is_valid() & has_key()), snapshots)
        .groupBy(*KEY)
        .agg(
            F.min("snapshot_id").alias("first_snapshot"),
            min_by("as_of", "snapshot_id").alias("arrived_on"),
        )
    )
    later_dates_window = preceding_frame(
        Window.partitionBy("symbol").orderBy(desc("trade_date"))
    )
    return first_arrivals.select(
        *KEY,
        "first_snapshot",
        F.min("first_snapshot").over(later_dates_window).alias("overtaken_in"),
        date_diff("arrived_on", "trade_date").alias("delay_days"),
    ).filter(col("overtaken_in") < col("first_snapshot"))


def _revision_window() -> WindowSpec:
    return Window.partitionBy(*KEY).orderBy("snapshot_id")
