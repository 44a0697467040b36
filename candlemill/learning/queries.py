"""Queries that train and apply the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.learning import anomalies, clusters, factors, forecasts
from candlemill.operators.clean import to_bars
from candlemill.sources.tables import Tables


def next_day_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher next close for the last 90 days, from earlier bars."""
    stored = Tables(spark, data_dir).stock_daily
    cutoff = forecasts.holdout_cutoff(stored)
    return forecasts.predict_direction(
        stored, forecasts.train_direction(stored, cutoff), cutoff
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next volume for the last 90 days, training on earlier bars."""
    stored = Tables(spark, data_dir).stock_daily
    cutoff = forecasts.holdout_cutoff(stored)
    return forecasts.predict_volume(
        stored, forecasts.train_volume(stored, cutoff), cutoff
    )


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five peer groups by volatility and liquidity."""
    return clusters.segment_symbols(Tables(spark, data_dir).stock_daily)


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading day's regime and the signal's hit rate in that regime."""
    return clusters.label_regimes(Tables(spark, data_dir).stock_daily)


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first three principal components of the symbols' returns, as daily series.

    The first is the market factor; the others usually capture differences between industries.
    """
    return factors.compute_common_factors(Tables(spark, data_dir).stock_daily)


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cleaned bar of the raw batch for anomalies against the stored history."""
    tables = Tables(spark, data_dir)
    return anomalies.score_bars(
        to_bars(tables.raw_bars), anomalies.fit_baselines(tables.stock_daily)
    )
