"""Read-only reconciliation of an uncleaned batch against the stored history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, lit, min_by, struct, when

from candlemill.functions.day_sets import day_block, day_set, days_before, without
from candlemill.operators.clean import has_key, is_valid
from candlemill.operators.keys import DateSpan
from candlemill.schemas import KEY


def compare_bars(bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Compare the cleaned batch's close and volume with the stored values by key.

    ``outcome`` is ``same``, ``changed``, ``batch_only`` or ``store_only``. Stored bars are included
    only within their symbol's date range in the batch. A single aggregation deduplicates the batch
    and matches the two sides in the same shuffle.
    """
    valid_bars = bars.filter(is_valid() & has_key())
    batch_rows = valid_bars.select(
        *KEY,
        "ingest_seq",
        col("close_price").alias("batch_close"),
        col("volume").alias("batch_volume"),
    )
    stored_rows = stored_bars.filter(
        has_key() & DateSpan.of(valid_bars).holds_date()
    ).select(
        *KEY,
        col("close_price").alias("stored_close"),
        col("volume").alias("stored_volume"),
    )
    batch_cols = ("batch_close", "batch_volume")
    stored_cols = ("stored_close", "stored_volume")
    merged = (
        batch_rows.unionByName(stored_rows, allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(
            *(min_by(name, "ingest_seq").alias(name) for name in batch_cols),
            *(F.max(name).alias(name) for name in stored_cols),
        )
    )
    in_batch = col("batch_close").isNotNull()
    symbol_window = Window.partitionBy("symbol")
    batch_date = when(in_batch, col("trade_date"))
    in_batch_range = col("trade_date").between(
        F.min(batch_date).over(symbol_window), F.max(batch_date).over(symbol_window)
    )
    outcome = (
        when(~in_batch, "store_only")
        .when(col("stored_close").isNull(), "batch_only")
        .when(struct(*batch_cols) == struct(*stored_cols), "same")
        .otherwise("changed")
    )
    return (
        merged.withColumn("covered", in_batch_range)
        .filter("covered")
        .select(*KEY, outcome.alias("outcome"), *batch_cols, *stored_cols)
    )


def preview_load(bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Count the existing and new keys for each symbol in a batch.

    ``late_rows`` counts new keys before the symbol's ``stored_until``, which backfill earlier gaps.
    """
    in_batch = col("in_batch")
    batch_keys = bars.filter(is_valid()).select(*KEY, lit(True).alias("in_batch"))
    day_bitmaps = (
        batch_keys.union(stored_bars.select(*KEY, lit(False)))
        .groupBy("symbol", day_block())
        .agg(
            day_set(in_batch).alias("offered"),
            day_set(~in_batch).alias("held"),
            F.max(when(~in_batch, col("trade_date"))).alias("held_until"),
        )
    )
    new_days = without("offered", "held")
    return (
        day_bitmaps.withColumn(
            "stored_until", F.max("held_until").over(Window.partitionBy("symbol"))
        )
        .filter(col("offered") != 0)
        .groupBy("symbol")
        .agg(
            F.sum(bit_count("offered")).alias("batch_rows"),
            F.sum(bit_count(without("offered", new_days))).alias("already_stored"),
            F.sum(bit_count(new_days)).alias("new_rows"),
            F.sum(bit_count(new_days.bitwiseAND(days_before("stored_until")))).alias(
                "late_rows"
            ),
            F.max("stored_until").alias("stored_until"),
        )
    )
