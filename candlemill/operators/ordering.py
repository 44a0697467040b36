"""Sort rows and assign global row numbers without moving the data to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from candlemill.frames import broadcast_if_small, checkpointed
from candlemill.functions.series import cumulative_frame
from candlemill.schemas import KEY


def key_order() -> list[Column]:
    """Return sort expressions for symbol (by Unicode code point) and then date, with nulls last."""
    return [asc_nulls_last(name) for name in KEY]


def sort_bars(bars: DataFrame) -> DataFrame:
    """Sort bars globally. Only exports need this, since window functions do their own sorting."""
    return bars.orderBy(*key_order())


def with_sort_position(
    df: DataFrame, output_col: str, *sort_cols: Column | str
) -> DataFrame:
    """Add a one-based row number ordered by ``sort_cols``."""
    sorted_df = df.orderBy(*sort_cols).withColumns(
        {"run": spark_partition_id(), "counter": monotonically_increasing_id()}
    )
    return add_global_position(sorted_df, output_col)


def add_global_position(df: DataFrame, output_col: str) -> DataFrame:
    """Replace the ``run`` and ``counter`` columns with a one-based global row number.

    ``run`` identifies a partition or file, and ``counter`` increments by one per row within it.
    Only the per-run offsets are computed in a single partition. Partitioning can change between
    evaluations, so the input is checkpointed before it is counted.
    """
    df = checkpointed(df)
    run_stats = df.groupBy("run").agg(
        count("*").alias("size"), F.max("counter").alias("last")
    )
    running_total = F.sum("size").over(cumulative_frame(Window.orderBy("run")))
    offsets = checkpointed(
        run_stats.select("run", (running_total - col("last")).alias("offset"))
    )
    return (
        df.join(broadcast_if_small(offsets, offsets.count()), "run")
        .withColumn(output_col, col("counter") + col("offset"))
        .drop("run", "counter", "offset")
    )
