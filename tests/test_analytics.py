"""Analytics tests for hand-computed cases and searches that cannot be expressed in SQL."""

import itertools

import numpy as np
import pytest

from candlemill.analytics import (
    backtest,
    expected_sql,
    performance,
    queries,
    renames,
    rolling,
    smoothing,
)
from candlemill.analytics.correlation import Hashing, find_correlated_pairs
from candlemill.frames import checkpointed
from candlemill.sources.tables import Tables
from tests import rough_market
from tests.brute_force import standardised_returns
from tests.builders import day, stored, values
from tests.compare import assert_same_rows, run_sql
from tests.plans import count_generated_rows


def test_trade_exits_at_exact_stop_price_and_last_trade_stays_open(spark):
    closes = [100] * 20 + [110, 120, 109, 108] + [50] * 25 + [60, 70, 64]
    trades = backtest.backtest_trailing_stop(
        stored(spark, {"A": closes, "FLAT": [5] * 30})
    )
    assert sorted(map(tuple, trades.collect())) == [
        ("A", day(20), 110.0, day(23), 108.0, 120.0),
        ("A", day(49), 60.0, None, None, 70.0),
    ]


def test_worst_drawdown_ties_use_earliest_trough_and_latest_peak(spark):
    history = stored(
        spark, {"A": [8, 7, 8, 4, 4, 8, 10, 5], "B": [4, 3], "C": [1, 1, 2]}
    )
    assert sorted(map(tuple, performance.worst_drawdowns(history).collect())) == [
        ("A", 0.5, day(2), day(3), day(5)),
        ("B", 0.25, day(0), day(1), None),
        ("C", 0.0, None, None, None),
    ]


def test_52_week_high_spans_364_days_and_tie_is_not_new_high(spark):
    extremes = rolling.compute_rolling_extremes(
        stored(spark, {"A": [9, *[None] * 362, 1, 5, 6, 6]})
    )
    assert values(extremes, "high_52w", "new_high", "new_low") == [
        (9.0, False, False),
        (9.0, False, True),
        (9.0, False, False),
        (6.0, True, False),
        (6.0, False, False),
    ]


def test_rsi_is_100_without_losses_and_50_for_flat_prices(spark):
    history = stored(
        spark, {"FLAT": [3] * 15, "SHORT": range(1, 15), "UP": range(1, 16)}
    )
    assert values(smoothing.rsi(history), "symbol", "rsi") == [
        ("FLAT", 50.0),
        ("UP", 100.0),
    ]


def test_constant_closes_have_zero_band_width_and_constant_returns_zero_volatility(
    spark,
):
    history = stored(spark, {"DOUBLING": [2**n for n in range(21)], "FLAT": [0.1] * 21})
    bands = values(rolling.bands(history), "lower_band", "upper_band", "volatility")
    assert [volatility for *_, volatility in bands] == [None, 0.0, None, 0.0]
    assert bands[-1][0] == bands[-1][1]


def test_beta_requires_nonzero_market_variance(spark):
    flat = [3] * 21
    varying = [3 + n % 2 for n in range(21)]
    assert tuple(performance.compute_betas(stored(spark, {"A": flat})).first()) == (
        "A",
        20,
        None,
        None,
    )
    betas = (
        performance.compute_betas(stored(spark, {"A": flat, "B": varying}))
        .orderBy("symbol")
        .collect()
    )
    assert (betas[0].beta, betas[0].correlation) == (0.0, None)
    assert (betas[1].beta, betas[1].correlation) == pytest.approx((2.0, 1.0))


def test_rename_groups_are_exact_with_duplicate_histories_and_hot_keys(spark, tmp_path):
    rng = np.random.default_rng(2)

    def make_bars(symbol, base_close, days):
        return [
            (symbol, day(n), 1.0, 1.0, 1.0, float(base_close + n), 10) for n in days
        ]

    rows = [row for n in range(60) for row in make_bars(f"COPY{n}", 100, range(40))]
    for n in range(40):
        rows += make_bars(
            f"PARTIAL{n}", 100, rng.choice(40, rng.integers(15, 35), replace=False)
        )
        # All of these share 19 placeholder bars, and only the first two have a twentieth in common.
        rows += make_bars(f"OWN{n}", 1, range(19)) + make_bars(
            f"OWN{n}", 1000 + max(n, 1), [19]
        )
    data_dir = rough_market.write(tmp_path, stock_daily=rows)
    groups = renames.find_rename_groups(
        Tables(spark, data_dir).stock_daily, block_size=8
    )
    assert_same_rows(groups, run_sql(expected_sql.RENAME_GROUPS, data_dir))


def test_rename_detection_generated_rows_scale_linearly_with_history(
    spark, monkeypatch
):
    generated_counts = []

    def checkpoint_and_count(df):
        checkpointed_df = checkpointed(df)
        generated_counts[-1] += count_generated_rows(df)
        return checkpointed_df

    monkeypatch.setattr(renames, "checkpointed", checkpoint_and_count)
    for length in (500, 5000):
        closes = list(range(1, length + 1))
        history = stored(
            spark, {"A": closes, "B": closes[:-50], "C": [None] * 30 + closes[30:]}
        )
        generated_counts.append(0)
        groups = renames.find_rename_groups(history).collect()
        assert sorted(map(tuple, groups)) == [(symbol, "A", 3, 2) for symbol in "ABC"]
    assert 8 * generated_counts[0] < generated_counts[1] < 12 * generated_counts[0]


def assert_similar_pair_recall(pairs_df, data_dir):
    symbols, _, returns = standardised_returns(data_dir)
    correlations = returns @ returns.T
    expected = {
        (symbols[a], symbols[b]): correlations[a, b]
        for a, b in itertools.combinations(range(len(symbols)), 2)
        if correlations[a, b] >= 0.8
    }
    rows = pairs_df.collect()
    actual = {(row.symbol_a, row.symbol_b): row.correlation for row in rows}
    assert actual == pytest.approx({pair: expected[pair] for pair in actual}, abs=1e-12)
    assert len(rows) == len(actual) >= 0.95 * len(expected) > 0


def test_correlated_pairs_match_brute_force(spark, data_dir):
    assert_similar_pair_recall(queries.correlated_pairs(spark, data_dir), data_dir)


def test_finds_pairs_near_threshold_in_skewed_buckets(spark, tmp_path):
    rng = np.random.default_rng(4)
    common_factor = rng.normal(size=90)
    weights = [2.0] * 60 + [0.3] * 120
    rows = [
        (f"S{n}", day(t), 1.0, 1.0, 1.0, close, 1)
        for n, weight in enumerate(weights)
        for t, close in enumerate(
            np.cumprod(1 + (weight * common_factor + rng.normal(size=90)) / 100)
        )
    ]
    data_dir = rough_market.write(tmp_path, stock_daily=rows)
    pairs_df = find_correlated_pairs(Tables(spark, data_dir).stock_daily, block_size=16)
    assert_similar_pair_recall(pairs_df, data_dir)


def test_candidate_pair_fraction_decreases_with_symbol_count():
    lsh_configs = [
        Hashing.choose(num_symbols, 0.8, 0.99) for num_symbols in (10**4, 10**6, 10**8)
    ]
    fractions = [config.tables / 2**config.bits for config in lsh_configs]
    assert fractions[0] > 5 * fractions[1] > 25 * fractions[2]
