"""Score incoming bars for anomalies against per-symbol baselines.

Validation accepts any positive close. This module catches what it misses: a halved or doubled
close, swapped high and low, a volume with extra zeros. Each bar has five log-scale features:

* ``jump``: the close over the median of the previous three closes, which is robust to one bad
  print; previous closes come from the batch, falling back to the history;
* ``body``: the close over the open;
* ``range``: the high over the low;
* ``breach``: how far the close is outside the low-high range; an infinite close always breaches;
* ``volume``: the volume.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
)

from candlemill.frames import checkpointed
from candlemill.functions.numbers import clamp, nan_to_null
from candlemill.functions.series import symbol_date_window
from candlemill.operators.clean import clean, filter_priced_bars
from candlemill.operators.keys import new_rows
from candlemill.operators.warmup import get_warmup_bars
from candlemill.schemas import KEY, PRICES


class _FeatureLimits(NamedTuple):
    """Per-feature limits. The history also has bad data, so fitting excludes values beyond
    ``plausible``. ``least_spread`` is a floor on the standard deviation; without it, any tick
    after a constant price would be an anomaly."""

    plausible: float
    least_spread: float


_FEATURE_LIMITS = {
    "jump": _FeatureLimits(plausible=0.3, least_spread=0.02),
    "body": _FeatureLimits(plausible=0.3, least_spread=0.02),
    "range": _FeatureLimits(plausible=0.3, least_spread=0.02),
    "breach": _FeatureLimits(plausible=0.001, least_spread=0.0002),
    "volume": _FeatureLimits(plausible=50, least_spread=0.3),
}

# Weight of the market-wide prior, as an equivalent number of the symbol's own bars.
_MARKET_WEIGHT = 5

_LOOKBACK_CLOSES = 3

# Zero, negative and infinite prices are clamped to these bounds so that they score as outliers.
_PRICE_BOUNDS = (1e-12, 1e18)


@dataclass(frozen=True)
class FeatureBaselines:
    """Baseline statistics for each feature.

    ``symbols`` holds the count, sum and sum of squares per symbol, and ``market`` the mean and mean
    square across all symbols. ``stored`` is the history that they were fitted on.
    """

    symbols: DataFrame
    market: Row
    stored: DataFrame


def fit_baselines(stored: DataFrame) -> FeatureBaselines:
    """Compute feature baselines from the stored bars in a single pass."""
    symbol_aggs, market_aggs = [], []
    for name, limits in _FEATURE_LIMITS.items():
        value = when(F.abs(name) <= limits.plausible, col(name))
        moments = {
            "bars": count(value),
            "sum": F.sum(value),
            "squares": F.sum(value * value),
        }
        symbol_aggs.append(
            struct(*(agg.alias(key) for key, agg in moments.items())).alias(name)
        )
        averages = (
            coalesce(
                try_divide(F.sum(f"{name}.{key}"), F.sum(f"{name}.bars")), lit(0.0)
            )
            for key in ("sum", "squares")
        )
        market_aggs.append(array(*averages).alias(name))
    symbol_stats = checkpointed(
        _with_features(filter_priced_bars(stored)).groupBy("symbol").agg(*symbol_aggs)
    )
    return FeatureBaselines(
        symbol_stats, symbol_stats.agg(*market_aggs).first(), stored
    )


def score_bars(
    bars: DataFrame, baselines: FeatureBaselines, threshold: float = 6
) -> DataFrame:
    """Clean the bars and score each by its most anomalous feature, reported as ``main_cause``.

    ``anomaly_score`` is the absolute z-score against the symbol's baseline, which is shrunk towards
    the market baseline when the symbol has little or no history. Every cleaned bar gets a row: a
    null date sorts as the symbol's latest bar, and a bar with a null symbol has no ``jump``.
    """
    incoming = checkpointed(clean(bars))
    warmup_bars = new_rows(
        get_warmup_bars(baselines.stored, incoming, _LOOKBACK_CLOSES), incoming
    )
    combined = incoming.withColumn("is_incoming", lit(True)).unionByName(
        warmup_bars.select(*KEY, "close_price"), allowMissingColumns=True
    )
    z_scores = [
        struct(
            _z_score(name, *baselines.market[name]).alias("score"),
            lit(name).alias("cause"),
        )
        for name in _FEATURE_LIMITS
    ]
    return (
        _with_features(combined, "ingest_seq", "close_price", "is_incoming")
        .filter("is_incoming")
        .join(
            baselines.symbols.select("symbol", struct(*_FEATURE_LIMITS).alias("norm")),
            "symbol",
            "left",
        )
        .withColumn("worst", greatest(*z_scores))
        .select(
            "ingest_seq",
            *KEY,
            "close_price",
            col("worst.score").alias("anomaly_score"),
            col("worst.cause").alias("main_cause"),
            (col("worst.score") > threshold).alias("is_anomaly"),
        )
    )


def _with_features(bars: DataFrame, *passthrough_cols: str) -> DataFrame:
    log_prices = {
        f"log_{price}": log(clamp(nan_to_null(price), *_PRICE_BOUNDS))
        for price in PRICES
    }
    open_, high, low, close = map(col, log_prices)
    lag1, lag2, lag3 = (
        lag(close, i + 1).over(symbol_date_window()) for i in range(_LOOKBACK_CLOSES)
    )
    # With only two previous closes, the median falls back to the one nearer the current close
    # (or the current close itself if it lies between them); with only one, to that close.
    prev_closes = [lag1, coalesce(lag2, lag1), coalesce(lag3, close)]
    prev_median = sum(prev_closes) - greatest(*prev_closes) - least(*prev_closes)
    is_infinite = (col("close_price") == math.inf).cast("double")
    return bars.withColumns(log_prices).select(
        *KEY,
        *passthrough_cols,
        when(isnotnull("symbol"), close - prev_median).alias("jump"),
        (close - open_).alias("body"),
        (high - low).alias("range"),
        greatest(close - high, low - close, is_infinite).alias("breach"),
        log1p(greatest("volume", lit(0))).alias("volume"),
    )


def _z_score(name: str, market_mean: float, market_mean_square: float) -> Column:
    """Return a feature's absolute z-score against its baseline, or 0 if the feature is null."""
    stats = {
        key: coalesce(col("norm")[name][key], lit(0))
        for key in ("bars", "sum", "squares")
    }
    weight = stats["bars"] + _MARKET_WEIGHT
    mean = (stats["sum"] + _MARKET_WEIGHT * market_mean) / weight
    variance = (
        stats["squares"] + _MARKET_WEIGHT * market_mean_square
    ) / weight - mean * mean
    stddev = sqrt(greatest(variance, lit(_FEATURE_LIMITS[name].least_spread ** 2)))
    return coalesce(F.abs(col(name) - mean) / stddev, lit(0.0))
