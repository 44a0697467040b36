"""Compute exact medians for a small number of very large groups.

Spark's built-in ``median`` collects all distinct values of a group in one task. This module first
bounds the median using a quantile sketch with a guaranteed rank error, iterating if necessary, and
then sorts only the values within those bounds.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    shiftright,
    struct,
    try_divide,
    when,
)

from candlemill.frames import broadcast_if_small, checkpointed
from candlemill.functions.series import cumulative_frame

_GRID_STEPS = 1_000


def aggregate_with_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    median_col: str,
    *aggregates: Column,
    max_ordered: int = 1_000_000,
) -> DataFrame:
    """Compute ``aggregates`` and the exact median of ``value_col`` for each group.

    Keys and values must not be null or NaN. No task sorts more than ``max_ordered`` values per
    group. This takes two passes over the data for groups of up to 100 million rows, and one more
    pass for each additional factor of 100.
    """
    bounds = _find_brackets(df, group_cols, value_col, aggregates, max_ordered)
    # Clamp smaller values to the lower bound to preserve the ranks of values within the bounds.
    counts = (
        df.join(bounds.select(*group_cols, "low", "high", "size"), list(group_cols))
        .filter(col(value_col) <= col("high"))
        .groupBy(*group_cols, "size", greatest(value_col, "low").alias("candidate"))
        .count()
    )
    rank = F.sum("count").over(
        cumulative_frame(Window.partitionBy(*group_cols).orderBy("candidate"))
    )
    lower_median = F.min(when(2 * col("rank") >= col("size"), col("candidate")))
    upper_median = F.min(when(2 * col("rank") > col("size"), col("candidate")))
    medians = (
        counts.withColumn("rank", rank)
        .groupBy(*group_cols)
        .agg(((lower_median + upper_median) / 2).alias(median_col))
    )
    return medians.join(bounds, list(group_cols)).select(
        *group_cols, "summary.*", median_col
    )


def _find_brackets(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    aggregates: Sequence[Column],
    max_ordered: int,
) -> DataFrame:
    """Return each group's aggregates, row count and narrow bounds around its median."""
    value = col(value_col)
    value_in_bounds = when((value > col("low")) & (value < col("high")), value)
    fractions = ", ".join(f"{step / _GRID_STEPS}D" for step in range(_GRID_STEPS + 1))
    quantiles = percentile_approx(
        value_in_bounds, expr(f"array({fractions})"), 2 * _GRID_STEPS
    )
    bounded = df.withColumns({"low": lit(-math.inf), "high": lit(math.inf)})
    while True:
        sketches = bounded.groupBy(*group_cols, "low", "high").agg(
            struct(*aggregates).alias("summary"),
            count("*").alias("size"),
            count_if(value <= col("low")).alias("below"),
            count(value_in_bounds).alias("inside"),
            quantiles.alias("grid"),
        )
        narrowed = checkpointed(
            sketches.select(*group_cols, "summary", "size", *_narrow_bounds())
        )
        group_count, too_wide = narrowed.agg(
            count("*"), F.max("inside") > max_ordered
        ).first()
        bounds = broadcast_if_small(narrowed, group_count)
        if not too_wide:
            return bounds
        bounded = df.join(bounds.select(*group_cols, "low", "high"), list(group_cols))


def _narrow_bounds() -> list[Column]:
    """Narrow the bounds to the quantiles around the median, padded by one step for sketch error."""
    group_size = col("size")
    inside_count = col("inside")

    def rank_to_step(rank: Column) -> Column:
        step = floor(try_divide((rank - col("below")) * _GRID_STEPS, inside_count))
        return when(
            inside_count > 0, greatest(least(step, lit(_GRID_STEPS + 1)), lit(-2))
        )

    low_step = rank_to_step(shiftright(group_size - 1, 1)) - 1
    high_step = rank_to_step(shiftright(group_size, 1) + 1) + 2
    return [
        coalesce(get("grid", low_step.cast("int")), "low").alias("low"),
        coalesce(get("grid", high_step.cast("int")), "high").alias("high"),
        floor(inside_count * (high_step - low_step + 1) / _GRID_STEPS).alias("inside"),
    ]
