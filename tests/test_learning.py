"""Test the models on holdout accuracy and against NumPy reference implementations."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from candlemill.learning import anomalies, clusters, factors, forecasts, queries
from candlemill.operators.clean import clean, to_bars
from candlemill.schemas import KEY
from candlemill.sources.tables import Tables
from tests import brute_force
from tests.builders import day, raw, stored, values
from tests.compare import assert_same_rows


def split_at_cutoff(data_dir, predictions_df):
    """Return the training bars before the cutoff and the holdout bars joined to predictions."""
    bars = brute_force.load_numbered_bars(data_dir)
    bars["volume"] = bars["volume"].clip(lower=0)
    by_symbol = bars.groupby("symbol")
    bars["true_close"] = by_symbol["close_price"].shift(-1)
    bars["true_volume"] = by_symbol["volume"].shift(-1)
    bars["true_baseline"] = by_symbol["volume"].rolling(5).mean().droplevel(0)
    is_holdout = bars["trade_date"] >= bars["trade_date"].max() - dt.timedelta(days=90)
    holdout_bars = bars[is_holdout & (bars["bar_no"] >= 20)]
    predictions_pdf = predictions_df.toArrow().to_pandas()
    scored = holdout_bars.merge(predictions_pdf, on=list(KEY), validate="one_to_one")
    assert len(scored) == len(holdout_bars) == len(predictions_pdf)
    return bars[~is_holdout], scored


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_direction_is_scored_for_every_holdout_bar(spark, rough_dir):
    _, scored = split_at_cutoff(rough_dir, queries.next_day_direction(spark, rough_dir))
    has_label = scored["true_close"].notna()
    assert (scored["went_up"].notna() == has_label).all()
    assert (scored["went_up"] == (scored["true_close"] > scored["close_price"]))[
        has_label
    ].all()
    assert scored["prob_up"].between(0, 1, inclusive="neither").all()


def test_direction_model_is_comparable_to_momentum_and_beats_base_rate(
    spark, sample_dir
):
    train_bars, scored = split_at_cutoff(
        sample_dir, queries.next_day_direction(spark, sample_dir)
    )
    scored = scored.dropna(subset="went_up")
    labels = scored["went_up"].astype(bool)
    momentum_auc = brute_force.area_under_roc(labels, scored["day_growth"])
    assert brute_force.area_under_roc(labels, scored["prob_up"]) > momentum_auc - 0.02
    base_rate = (train_bars["true_close"] > train_bars["close_price"]).mean()
    assert log_loss(labels, scored["prob_up"]) < log_loss(labels, base_rate)


def test_volume_forecast_beats_five_bar_average(spark, data_dir):
    _, scored = split_at_cutoff(data_dir, queries.volume_forecast(spark, data_dir))
    np.testing.assert_allclose(scored["next_volume"], scored["true_volume"])
    np.testing.assert_allclose(scored["baseline"], scored["true_baseline"])
    assert np.isfinite(scored["forecast"]).all() and (scored["forecast"] >= 0).all()
    log_volumes = np.log1p(scored[["forecast", "baseline", "next_volume"]])
    msle = (log_volumes.sub(log_volumes["next_volume"], axis=0) ** 2).mean()
    assert msle["forecast"] < 0.9 * msle["baseline"]


@pytest.mark.parametrize(
    ("train", "predict", "prediction"),
    [
        (forecasts.train_direction, forecasts.predict_direction, "prob_up"),
        (forecasts.train_volume, forecasts.predict_volume, "forecast"),
    ],
)
def test_forecasts_have_no_lookahead_bias(spark, rough_dir, train, predict, prediction):
    history = Tables(spark, rough_dir).stock_daily
    cutoff = forecasts.holdout_cutoff(history)

    def perturb_from(start_date):
        factor = when(col("trade_date") >= start_date, 3).otherwise(1)
        return history.withColumns(
            {c: col(c) * factor for c in ("close_price", "volume")}
        )

    model = train(history, cutoff)
    assert model.weights and train(
        perturb_from(cutoff), cutoff
    ).weights == pytest.approx(model.weights)
    end_date = cutoff + dt.timedelta(days=30)
    assert_same_rows(
        *(
            predict(df, model, cutoff)
            .where(col("trade_date") < end_date)
            .select(*KEY, prediction)
            for df in (history, perturb_from(end_date))
        )
    )


@pytest.mark.parametrize("length", [25, 400])
def test_forecasts_handle_short_or_constant_history(spark, length):
    history = stored(spark, {"A": [5] * length})
    cutoff = forecasts.holdout_cutoff(history)
    direction_model = forecasts.train_direction(history, cutoff)
    assert (
        0
        < forecasts.predict_direction(history, direction_model, cutoff).first().prob_up
        <= 0.5
    )
    volume_model = forecasts.train_volume(history, cutoff)
    assert forecasts.predict_volume(
        history, volume_model, cutoff
    ).first().forecast == pytest.approx(100)


@pytest.mark.parametrize("train", [forecasts.train_direction, forecasts.train_volume])
@pytest.mark.parametrize("rows", [3, 50])
def test_fits_weights_on_small_training_set(spark, train, rows):
    history = stored(spark, {"A": [5, 6] * 40}).withColumn(
        "volume", expr("bigint(close_price)")
    )
    model = train(history, day(20 + rows))
    assert len(model.weights) >= 6 and min(model.weights.values()) < 0


def test_symbol_clusters_converge_to_near_optimal_cost(spark, data_dir):
    bars = brute_force.load_numbered_bars(data_dir)
    bars["turnover"] = bars["close_price"] * bars["volume"].clip(lower=0)
    expected = bars.groupby("symbol").agg(
        volatility=("day_growth", "std"),
        log_turnover=("turnover", lambda turnover: np.log1p(turnover.mean())),
        idle_share=("volume", lambda volume: (volume <= 0).mean()),
    )[bars.groupby("symbol").size() > 20]
    result = (
        queries.symbol_clusters(spark, data_dir).orderBy("symbol").toArrow().to_pandas()
    )
    assert list(result["symbol"]) == list(expected.index)
    np.testing.assert_allclose(result[expected.columns], expected, atol=1e-12)

    points = ((expected - expected.mean()) / expected.std(ddof=0)).to_numpy()
    cluster_ids = result["cluster_id"].to_numpy()
    centroids = np.array([points[cluster_ids == n].mean(axis=0) for n in range(5)])
    distances = brute_force.squared_distances(points, centroids)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    cost = distances[np.arange(len(points)), cluster_ids].mean()
    assert cost <= brute_force.best_clustering_cost(points, 5) + 0.3


def test_clustering_handles_fewer_distinct_symbols_than_clusters(spark):
    closes = {"A": [5] * 21, "B": [5] * 21, "TOO SHORT": [5] * 20}
    one_cluster_df = clusters.segment_symbols(stored(spark, closes))
    assert [row.cluster_id for row in one_cluster_df.collect()] == [0, 0]
    two_clusters_df = clusters.segment_symbols(
        stored(spark, closes | {"C": range(1, 22)})
    )
    a, b, c = (row.cluster_id for row in two_clusters_df.orderBy("symbol").collect())
    assert a == b != c


def test_detects_synthetic_market_regimes(spark):
    rng = np.random.default_rng(6)
    noise = np.resize([1, -1], 100) * rng.uniform(0.5, 1.5, 100)
    regime_returns = {
        "calm": noise / 500,
        "trending": 0.005 + noise / 500,
        "turbulent": noise / 25,
    }
    returns = np.concatenate(list(regime_returns.values()))
    closes = {
        f"S{n}": 100 * np.cumprod(1 + returns + rng.normal(0, 0.001, 300))
        for n in range(5)
    }
    by_date = {
        row.trade_date: row
        for row in clusters.label_regimes(stored(spark, closes)).collect()
    }
    for index, regime in enumerate(regime_returns):
        assert {by_date[day(100 * index + n)].regime for n in range(25, 100)} == {
            regime
        }
    assert (
        by_date[day(190)].regime_hit_rate
        > 0.9
        > 0.6
        > by_date[day(290)].regime_hit_rate
    )
    assert [by_date[day(n)].regime is None for n in range(300)] == [True] * 20 + [
        False
    ] * 280


def test_factors_match_leading_singular_vectors(spark, data_dir):
    symbols, dates, returns = brute_force.standardised_returns(data_dir)
    _, singular_values, vectors = np.linalg.svd(returns, full_matrices=False)
    result = queries.return_factors(spark, data_dir).toArrow().to_pandas()
    actual = result.pivot(
        index="factor_no", columns="trade_date", values="factor_value"
    )
    assert list(actual.index) == [1, 2, 3] and list(actual) == dates
    signs = [[np.sign(max(vector, key=abs))] for vector in vectors[:3]]
    np.testing.assert_allclose(actual, vectors[:3] * signs, atol=1e-9)
    explained_variance_ratios = result.groupby("factor_no")["explained_share"].max()
    np.testing.assert_allclose(
        explained_variance_ratios, singular_values[:3] ** 2 / len(symbols)
    )


def test_factors_match_svd_over_ten_thousand_days(spark):
    rng = np.random.default_rng(9)
    returns = (rng.normal(size=(8, 3)) @ rng.normal(size=(3, 10_000))) / 200
    returns += rng.normal(size=returns.shape) / 500
    returns[:, 0] = 0
    history = stored(
        spark, {f"S{n}": np.cumprod(1 + row) for n, row in enumerate(returns)}
    )
    result = (
        factors.compute_common_factors(history)
        .orderBy("factor_no", "trade_date")
        .toArrow()
    )
    centred = returns - returns.mean(axis=1, keepdims=True)
    vectors = np.linalg.svd(
        centred / centred.std(axis=1, keepdims=True), full_matrices=False
    ).Vh
    actual = result["factor_value"].to_numpy().reshape(3, -1)
    np.testing.assert_allclose(np.abs(actual @ vectors[:3].T), np.eye(3), atol=1e-9)


def test_perfectly_correlated_symbols_have_single_factor(spark):
    closes = np.random.default_rng(8).uniform(1, 2, 70)
    rows = factors.compute_common_factors(
        stored(spark, {"A": closes, "B": 2 * closes})
    ).collect()
    assert {row.factor_no for row in rows} == {1} and rows[
        0
    ].explained_share == pytest.approx(1)


def test_flags_injected_anomalies_but_not_valid_bars(spark, sample_dir):
    history = Tables(spark, sample_dir).stock_daily
    is_holdout = col("trade_date") >= forecasts.holdout_cutoff(history)
    bucket = pmod(xxhash64(*KEY), lit(200))
    # Corrupt a few holdout bars by hash bucket: 0 doubles all prices, 1 halves the close,
    # and 2 swaps high and low.
    scale = when(bucket == 0, 2).otherwise(1)
    high = col("high_price")
    low = col("low_price")
    incoming = history.where(is_holdout & (high > low)).withColumns(
        {
            "ingest_seq": bucket,
            "open_price": col("open_price") * scale,
            "high_price": when(bucket == 2, low).otherwise(high * scale),
            "low_price": when(bucket == 2, high).otherwise(low * scale),
            "close_price": col("close_price") * when(bucket == 1, 0.5).otherwise(scale),
        }
    )
    scores = anomalies.score_bars(
        incoming, anomalies.fit_baselines(history.where(~is_holdout))
    )
    anomaly_type = least("ingest_seq", lit(3))
    anomaly_rates = scores.groupBy(anomaly_type).agg(
        count_if("is_anomaly") / count("*")
    )
    doubled, halved, swapped, valid = (
        rate for _, rate in sorted(anomaly_rates.collect())
    )
    assert min(doubled, halved, swapped) > 0.85 and valid < 0.01


def test_single_day_batch_is_scored_against_historical_closes(spark):
    closes = {"DOUBLED": 21.0, "HUNDREDFOLD": 1000.0, "INFINITE": np.inf, "SOUND": 10.6}
    history = stored(spark, dict.fromkeys(closes, 10.5 + np.sin(np.arange(60) / 9) / 2))
    bars = [
        (symbol, 60, close, 100)
        for symbol, close in (closes | {"UNKNOWN": np.inf}).items()
    ]
    scores = anomalies.score_bars(
        to_bars(raw(spark, bars)), anomalies.fit_baselines(history)
    )
    assert values(scores, "is_anomaly") == [True, True, True, False, True]


def test_every_bar_in_dirty_dataset_gets_finite_score(spark, rough_dir):
    scores = queries.bar_anomaly_scores(spark, rough_dir).toArrow().to_pandas()
    assert (
        np.isfinite(scores["anomaly_score"]).all()
        and not scores.duplicated(list(KEY)).any()
    )
    assert len(scores) == clean(to_bars(Tables(spark, rough_dir).raw_bars)).count()
    unseen_symbol_scores = scores[scores["symbol"] == "NA"]
    assert unseen_symbol_scores["is_anomaly"].mean() < 0.5
