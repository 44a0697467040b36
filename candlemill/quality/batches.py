"""Data quality checks for uncleaned batches: missing closes, duplicate keys and rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from candlemill.functions.numbers import is_missing
from candlemill.operators.clean import nullify_nan_prices, is_valid
from candlemill.operators.keys import join_null_safe
from candlemill.schemas import KEY, VALUES
from candlemill.settings import MISSING_CLOSE_WARN_PCT
from candlemill.sinks.files import read_stage, write_stage


def compute_missing_close_rates(
    bars: DataFrame, warn_pct: float = MISSING_CLOSE_WARN_PCT
) -> DataFrame:
    """Compute the percentage of feed rows with a missing close, per snapshot and ticker.

    The row with a null ticker is the snapshot total. ``warn`` compares whole numbers so that
    rounding can't trigger a warning at exactly ``warn_pct``.
    """
    grouping_sets = [["snapshot_id", "ticker"], ["snapshot_id"]]
    # Pre-aggregate, because grouping sets replicate their input once per set.
    ticker_counts = bars.groupBy(*grouping_sets[0]).agg(
        count("*").alias("rows"), count_if(is_missing("close_price")).alias("missing")
    )
    row_count = F.sum("rows")
    missing_count = F.sum("missing")
    return ticker_counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        row_count.alias("row_count"),
        missing_count.alias("missing_closes"),
        (missing_count / row_count * 100).alias("missing_pct"),
        (missing_count * 100 > row_count * warn_pct).alias("warn"),
    )


def find_duplicate_keys(bars: DataFrame) -> DataFrame:
    """Find duplicate keys within each snapshot. ``variants`` is 1 if all their values match."""
    variants = (
        nullify_nan_prices(bars)
        .groupBy("snapshot_id", *KEY, *VALUES)
        .agg(
            count("*").alias("copies"),
            F.min("ingest_seq").alias("first_seq"),
            F.max("ingest_seq").alias("last_seq"),
        )
    )
    return (
        variants.groupBy("snapshot_id", *KEY)
        .agg(
            (F.sum("copies") - 1).alias("surplus"),
            count("*").alias("variants"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        )
        .filter(col("surplus") > 0)
    )


def find_rejected_rows(bars: DataFrame) -> DataFrame:
    """Return the rows that cleaning drops, each with the first ``reason`` that applies.

    ``kept_seq`` identifies the row kept for the same key, which may have arrived later, and is null
    if all rows for the key were rejected. Only keys with a rejected row are joined.
    """
    key_stats = bars.groupBy(*KEY).agg(
        count("*").alias("rows"),
        F.min(when(is_valid(), col("ingest_seq"))).alias("kept_seq"),
    )
    keys_with_rejects = key_stats.filter(
        (col("rows") > 1) | col("kept_seq").isNull()
    ).drop("rows")
    reason = (
        when(is_missing("close_price"), "missing_close")
        .when(col("volume").isNull(), "missing_volume")
        .when(col("close_price") <= 0, "price")
        .otherwise("duplicate")
    )
    return (
        join_null_safe(bars, keys_with_rejects, KEY, "inner")
        .filter(~col("ingest_seq").eqNullSafe(col("kept_seq")))
        .select(
            "ingest_seq",
            *KEY,
            col("close_price").alias("bar_close"),
            col("volume").alias("bar_volume"),
            reason.alias("reason"),
            "kept_seq",
        )
    )


def quarantine(bars: DataFrame, quarantine_dir: str) -> DataFrame:
    """Write the output of :func:`find_rejected_rows` for review and return the saved rows."""
    rejected_rows = find_rejected_rows(bars)
    write_stage(rejected_rows, quarantine_dir)
    return read_stage(bars.sparkSession, quarantine_dir, rejected_rows.schema)
