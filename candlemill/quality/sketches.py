"""Approximate feed archive statistics that scan once and shuffle only fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from candlemill.functions.series import cumulative_frame
from candlemill.operators.calendar import snapshot_window
from candlemill.schemas import KEY

# 2**14 entries make a theta sketch exact up to that count, with a standard error of 0.8% beyond.
_THETA_LOG_ENTRIES = 14

# A frequent-items sketch that tracks n items has a count error below this factor * total_rows / n.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_cardinality(bars: DataFrame) -> DataFrame:
    """Estimate distinct symbols and keys per snapshot, and cumulative distinct keys.

    Theta sketches keep the smallest hashes, so the estimates depend only on which keys occur, and
    not on row order, duplicates or partitioning.
    """
    sketches = bars.groupBy("snapshot_id").agg(
        count("*").alias("row_count"),
        theta_sketch_agg(xxhash64("symbol"), _THETA_LOG_ENTRIES).alias("symbols"),
        theta_sketch_agg(xxhash64(*KEY), _THETA_LOG_ENTRIES).alias("keys"),
    )
    cumulative_sketch = theta_union_agg("keys", _THETA_LOG_ENTRIES).over(
        cumulative_frame(snapshot_window())
    )
    return sketches.select(
        "snapshot_id",
        "row_count",
        theta_sketch_estimate("symbols").alias("symbols"),
        theta_sketch_estimate("keys").alias("bar_keys"),
        theta_sketch_estimate(cumulative_sketch).alias("bar_keys_so_far"),
    )


def find_heavy_hitters(
    feed: DataFrame, min_share: float = 0.02, slack: float = 0.005
) -> DataFrame:
    """Find tickers with at least ``min_share`` of all rows, and none below ``min_share - slack``.

    The sketch is sized for an error below ``slack / 2``, with the threshold midway between bounds.
    """
    if not 0 < slack < min_share:
        raise ValueError(
            f"slack must lie between 0 and the share {min_share}, not {slack}"
        )
    threshold = min_share - slack / 2
    max_candidates = math.ceil(1 / (min_share - slack))
    max_tracked = math.ceil(2 * _FREQUENT_ITEMS_ERROR / slack)
    top_k = call_function(
        "approx_top_k", col("ticker"), lit(max_candidates), lit(max_tracked)
    )
    return (
        feed.agg(top_k.alias("top"), count("*").alias("total_rows"))
        .select(inline("top").alias("ticker", "est_rows"), "total_rows")
        .filter(col("est_rows") >= threshold * col("total_rows"))
    )
