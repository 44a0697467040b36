"""Forecast the close direction and volume of a symbol's next bar.

Features are backward-looking, and bars on or after the cutoff are removed before the training set
is built, so the holdout period cannot leak into training features or labels.
"""

import datetime as dt
import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    exp,
    expm1,
    greatest,
    lag,
    lead,
    lit,
    log1p,
    row_number,
    signum,
    tanh,
)

from candlemill.frames import cached
from candlemill.functions.numbers import clamp
from candlemill.functions.series import symbol_date_window, last_rows
from candlemill.operators.clean import filter_priced_bars
from candlemill.operators.indicators import LONG_LENGTH, SHORT_LENGTH, VOLUME_LENGTH
from candlemill.schemas import KEY

log = logging.getLogger(__name__)

HOLDOUT_DAYS = 90

# Log returns are clamped to this magnitude so that a bad print cannot dominate a fit.
_MAX_LOG_RETURN = 0.1
_MAX_LOG_ODDS = 10.0
_MAX_LOG_VOLUME = math.log(2**63)


@dataclass(frozen=True)
class LinearModel:
    """Fitted weights by feature name. Scoring uses native column expressions."""

    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        terms = (weight * col(name) for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def holdout_cutoff(stored: DataFrame, days: int = HOLDOUT_DAYS) -> dt.date | None:
    """Return the date ``days`` before the latest bar, or ``None`` if there are no bars."""
    return (
        filter_priced_bars(stored).agg(date_sub(F.max("trade_date"), days)).first()[0]
    )


def train_direction(stored: DataFrame, cutoff: dt.date | None) -> LinearModel:
    """Fit a logistic regression for a higher next close on the bars before the cutoff.

    Falls back to the smoothed base rate unless the training set contains both classes.
    """
    features = _direction_features()
    train_df = _build_training_set(
        stored, cutoff, features, _is_next_close_higher().cast("double")
    )
    with cached(train_df):
        num_rows, num_positive = train_df.agg(
            count("*"), count_if(col("label") > 0)
        ).first()
        if num_positive in (0, num_rows):
            log.warning(
                "%d of %d training bars rise; using the base rate",
                num_positive,
                num_rows,
            )
            return LinearModel(
                math.log((num_positive + 1) / (num_rows - num_positive + 1))
            )
        # The L2 penalty acts as a fixed prior on the weights, so it weakens as the history grows.
        return _fit(
            LogisticRegression(regParam=50 / num_rows, tol=1e-4, maxIter=30),
            train_df,
            features,
        )


def predict_direction(
    stored: DataFrame, model: LinearModel, cutoff: dt.date | None
) -> DataFrame:
    """Return each holdout bar's probability of a higher next close, with the actual outcome."""
    log_odds = clamp(model.score(), -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    scoring_df = _build_scoring_set(
        stored, cutoff, {**_direction_features(), "went_up": _is_next_close_higher()}
    )
    return scoring_df.select(
        *KEY, "went_up", (1 / (1 + exp(-log_odds))).alias("prob_up")
    )


def train_volume(stored: DataFrame, cutoff: dt.date | None) -> LinearModel:
    """Fit a least-squares regression for the next log volume on the bars before the cutoff.

    Falls back to the five-bar average if the training set is empty.
    """
    features = _volume_features()
    train_df = _build_training_set(stored, cutoff, features, log1p(_next_volume()))
    with cached(train_df):
        if not train_df.count():
            log.warning("no training bars; using the five-bar average")
            return LinearModel(0.0, {"log_baseline": 1.0})
        return _fit(GeneralizedLinearRegression(regParam=1e-3), train_df, features)


def predict_volume(
    stored: DataFrame, model: LinearModel, cutoff: dt.date | None
) -> DataFrame:
    """Forecast the next volume for each holdout bar, with the five-bar average as a baseline."""
    eval_cols = {
        "next_volume": _next_volume(),
        "baseline": _rolling_mean(_non_negative_volume(), VOLUME_LENGTH),
    }
    forecast = expm1(clamp(model.score(), 0.0, _MAX_LOG_VOLUME))
    scoring_df = _build_scoring_set(stored, cutoff, {**_volume_features(), **eval_cols})
    return scoring_df.select(*KEY, *eval_cols, forecast.alias("forecast"))


def _direction_features() -> dict[str, Column]:
    close = col("close_price")
    log_return = col("move")
    return {
        "last_move": log_return,
        "last_direction": signum(log_return),
        "relative_move": log_return
        / (_rolling_mean(F.abs(log_return), LONG_LENGTH) + 1e-4),
        "moving_share": _rolling_mean(signum(F.abs(log_return)), LONG_LENGTH),
        "stretch": _clamped_log(close / _rolling_mean(close, SHORT_LENGTH)),
        "trend": _clamped_log(
            _rolling_mean(close, SHORT_LENGTH) / _rolling_mean(close, LONG_LENGTH)
        ),
        "volume_surprise": tanh(
            col("log_volume") - _rolling_mean(col("log_volume"), VOLUME_LENGTH)
        ),
    }


def _volume_features() -> dict[str, Column]:
    log_volume = col("log_volume")
    return {
        "last_level": log_volume,
        "previous_level": lag(log_volume).over(symbol_date_window()),
        "short_level": _rolling_mean(log_volume, VOLUME_LENGTH),
        "long_level": _rolling_mean(log_volume, LONG_LENGTH),
        "log_baseline": log1p(_rolling_mean(_non_negative_volume(), VOLUME_LENGTH)),
        "move_size": F.abs("move"),
    }


def _is_next_close_higher() -> Column:
    return lead("close_price").over(symbol_date_window()) > col("close_price")


def _non_negative_volume() -> Column:
    return greatest("volume", lit(0))


def _next_volume() -> Column:
    return lead(_non_negative_volume()).over(symbol_date_window())


def _rolling_mean(value: Column, length: int) -> Column:
    return (
        F.sum(value.cast("double")).over(last_rows(symbol_date_window(), length))
        / length
    )


def _clamped_log(ratio: Column) -> Column:
    return F.log(clamp(ratio, math.exp(-_MAX_LOG_RETURN), math.exp(_MAX_LOG_RETURN)))


def _with_features(bars: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add the given columns and drop bars with insufficient history to compute all of them."""
    ratio = col("close_price") / lag("close_price").over(symbol_date_window())
    base_cols = {
        "bar_no": row_number().over(symbol_date_window()),
        "move": _clamped_log(ratio),
        "log_volume": log1p(_non_negative_volume()),
    }
    return (
        bars.withColumns(base_cols)
        .withColumns(dict(columns))
        .filter(col("bar_no") >= LONG_LENGTH)
    )


def _build_training_set(
    stored: DataFrame,
    cutoff: dt.date | None,
    features: Mapping[str, Column],
    label: Column,
) -> DataFrame:
    train_bars = filter_priced_bars(stored).filter(col("trade_date") < cutoff)
    train_df = _with_features(train_bars, {**features, "label": label})
    return train_df.filter(col("label").isNotNull()).select(*features, "label")


def _build_scoring_set(
    stored: DataFrame, cutoff: dt.date | None, columns: Mapping[str, Column]
) -> DataFrame:
    # Warm-up bars can be arbitrarily old, so select them by row offset before the costly windows.
    last_dependent_date = lead("trade_date", LONG_LENGTH, dt.date.max).over(
        symbol_date_window()
    )
    bars = filter_priced_bars(stored).withColumn("last_served", last_dependent_date)
    holdout_with_warmup = bars.filter(col("last_served") >= cutoff)
    return _with_features(holdout_with_warmup, columns).filter(
        col("trade_date") >= cutoff
    )


def _fit(estimator, train_df: DataFrame, features: Mapping[str, Column]) -> LinearModel:
    assembled = train_df.select(
        array_to_vector(array(*features)).alias("features"), "label"
    )
    model = estimator.fit(assembled)
    return LinearModel(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )
