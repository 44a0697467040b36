"""Cluster symbols by trading behaviour, and trading days into market regimes."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lead,
    lit,
    log1p,
    row_number,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from candlemill.frames import checkpointed
from candlemill.functions.numbers import clamp
from candlemill.functions.series import (
    BUY,
    NEUTRAL,
    symbol_date_window,
    growth,
    last_rows,
)
from candlemill.operators.calendar import date_window
from candlemill.operators.clean import filter_priced_bars
from candlemill.operators.indicators import LONG_LENGTH, add_indicators

SYMBOL_FEATURES = ("volatility", "log_turnover", "idle_share")
DAY_FEATURES = ("volatility", "trend_strength")


def segment_symbols(
    stored: DataFrame, num_clusters: int = 5, min_returns: int = 20
) -> DataFrame:
    """Cluster symbols by return volatility, turnover and the fraction of zero-volume days."""
    turnover = col("close_price") * greatest("volume", lit(0))
    symbol_features = (
        filter_priced_bars(stored)
        .withColumn("change", growth("close_price", symbol_date_window()) - 1)
        .groupBy("symbol")
        .agg(
            count("change").alias("returns"),
            stddev_samp("change").alias("volatility"),
            log1p(avg(turnover)).alias("log_turnover"),
            (count_if(col("volume") <= 0) / count("*")).alias("idle_share"),
        )
        .filter(col("returns") >= min_returns)
        .select("symbol", *SYMBOL_FEATURES)
    )
    clustered, _ = fit_k_means(symbol_features, SYMBOL_FEATURES, num_clusters)
    return clustered


def label_regimes(
    stored: DataFrame, length: int = LONG_LENGTH, max_abs_return: float = 0.2
) -> DataFrame:
    """Label each trading day ``calm``, ``trending`` or ``turbulent`` from its last ``length`` days.

    Days are clustered by the volatility of the mean return and by ``trend_strength``, the absolute
    net return over the sum of absolute returns. The most volatile cluster is turbulent, and of the
    other two the one with the stronger trend is trending. ``signals`` counts the day's BUY and SELL
    bars whose next close differs, ``signals_right`` those that predicted the direction, and
    ``regime_hit_rate`` is their ratio over all days of the regime: the signal's accuracy in it.

    ``market_return`` is the mean of the symbols' returns, each clamped to +/- ``max_abs_return`` so
    that a bad print doesn't skew it; pass infinity for the unclamped mean. The first ``length``
    days have insufficient history, so their features and regime are null.
    """
    daily_features = checkpointed(
        _compute_daily_features(stored, length, max_abs_return)
    )
    has_features = col("volatility").isNotNull()
    clustered, centroids = fit_k_means(
        daily_features.filter(has_features), DAY_FEATURES, 3
    )
    all_days = clustered.unionByName(
        daily_features.filter(~has_features), allowMissingColumns=True
    )
    regime_name = lit(_name_regimes(centroids))[col("cluster_id")]
    regime_window = Window.partitionBy("cluster_id")
    hit_rate = try_divide(
        F.sum("signals_right").over(regime_window), F.sum("signals").over(regime_window)
    )
    return all_days.select(
        "trade_date",
        regime_name.alias("regime"),
        "market_return",
        *DAY_FEATURES,
        "signals",
        "signals_right",
        when(has_features, hit_rate).alias("regime_hit_rate"),
    )


def fit_k_means(
    df: DataFrame, features: Sequence[str], num_clusters: int, num_runs: int = 4
) -> tuple[DataFrame, np.ndarray]:
    """Fit k-means on standardised features; return ``df`` with ``cluster_id``, and the centroids.

    A run can converge to a poor local optimum, so several seeds are fitted in parallel and the
    model with the lowest training cost is used.
    """
    df = checkpointed(df)
    stats = df.agg(
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in features)
    ).first()
    if not any(stddev for _, stddev in stats):
        # MLlib cannot handle empty input or all-constant features.
        return df.withColumn("cluster_id", lit(0)), np.zeros((1, len(features)))
    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(features, stats)
    ]
    assembled = df.withColumn("features", array_to_vector(array(*scaled)))

    @inheritable_thread_target(df.sparkSession)
    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=2e-3, predictionCol="cluster_id"
        )
        return estimator.fit(assembled)

    with ThreadPoolExecutor(num_runs) as pool:
        best_model = min(
            pool.map(fit, range(num_runs)), key=lambda model: model.summary.trainingCost
        )
    return best_model.transform(assembled).drop("features"), np.array(
        best_model.clusterCenters()
    )


def _name_regimes(centroids: np.ndarray) -> list[str]:
    """Assign regime names to up to three clusters. One is always ``calm``."""
    volatility, trend_strength = centroids.T
    names = ["calm"] * len(centroids)
    unassigned = set(range(len(centroids)))
    for name, feature in (("turbulent", volatility), ("trending", trend_strength)):
        if len(unassigned) > 1:
            cluster_id = max(unassigned, key=feature.item)
            names[cluster_id] = name
            unassigned.remove(cluster_id)
    return names


def _compute_daily_features(
    stored: DataFrame, length: int, max_abs_return: float
) -> DataFrame:
    close = col("close_price")
    bars = filter_priced_bars(stored).withColumns(
        {
            "change": clamp(
                growth(close, symbol_date_window()) - 1, -max_abs_return, max_abs_return
            ),
            "next_close": lead(close).over(symbol_date_window()),
        }
    )
    is_evaluable = (col("signal") != NEUTRAL) & (col("next_close") != close)
    is_correct = (col("signal") == BUY) == (col("next_close") > close)
    daily_stats = (
        add_indicators(bars)
        .groupBy("trade_date")
        .agg(
            coalesce(avg("change"), lit(0.0)).alias("market_return"),
            count_if(is_evaluable).alias("signals"),
            count_if(is_evaluable & is_correct).alias("signals_right"),
        )
    )
    frame = last_rows(date_window(), length)
    market_return = col("market_return")
    trend_strength = try_divide(
        F.abs(F.sum(market_return).over(frame)), F.sum(F.abs(market_return)).over(frame)
    )
    has_full_window = row_number().over(date_window()) > length
    return daily_stats.withColumns(
        {
            "volatility": when(has_full_window, stddev_pop(market_return).over(frame)),
            "trend_strength": when(has_full_window, coalesce(trend_strength, lit(0.0))),
        }
    )
