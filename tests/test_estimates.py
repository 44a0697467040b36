"""Test sketch-based estimates against exact counts."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from candlemill.analytics.market import PERCENTILES
from candlemill.analytics.queries import approx_return_quantiles
from candlemill.quality import expected_sql, queries
from candlemill.quality.sketches import estimate_cardinality, find_heavy_hitters
from tests.brute_force import load_numbered_bars
from tests.compare import assert_same_rows, run_sql


def test_cardinalities_are_within_five_percent(spark, data_dir):
    estimates = (
        queries.approx_feed_cardinality(spark, data_dir)
        .orderBy("snapshot_id")
        .collect()
    )
    exact = run_sql(
        f"{expected_sql.EXACT_CARDINALITY} ORDER BY snapshot_id", data_dir
    ).to_pylist()
    for estimate, counts in zip(estimates, exact, strict=True):
        assert estimate.row_count == counts["row_count"]
        assert estimate.asDict() == pytest.approx(counts, rel=0.05)


def test_large_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    bars = spark.range(300_000, numPartitions=1).selectExpr(
        "id DIV 100000 snapshot_id",
        "string(id % 150000) symbol",
        "CAST(NULL AS DATE) trade_date",
    )
    estimates = (
        estimate_cardinality(bars).drop("row_count").orderBy("snapshot_id").toArrow()
    )
    assert estimates["bar_keys"].to_pylist() == pytest.approx([100_000] * 3, rel=0.05)
    assert estimates["bar_keys_so_far"].to_pylist() == pytest.approx(
        [1e5, 1.5e5, 1.5e5], rel=0.05
    )
    estimates_with_duplicates = estimate_cardinality(bars.union(bars).repartition(5))
    assert_same_rows(estimates_with_duplicates.drop("row_count"), estimates)


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    exact = run_sql(
        "SELECT ticker, count(*) n FROM feed_bars GROUP BY 1", data_dir
    ).to_pydict()
    counts = dict(zip(exact["ticker"], exact["n"]))
    total = sum(exact["n"])
    actual = queries.heavy_tickers(spark, data_dir).collect()
    assert {row.ticker for row in actual} >= {
        t for t, n in counts.items() if n >= 0.02 * total
    }
    for ticker, estimate, total_rows in actual:
        assert total_rows == total and counts[ticker] >= 0.015 * total
        assert abs(estimate - counts[ticker]) <= 0.005 * total


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    ticker = (
        when(bucket < 200, "TWO")
        .when(bucket < 349, "UNDER")
        .when(bucket < 3_682, "THIRD")
    )
    feed_df = spark.range(500_000).select(ticker.otherwise(F.hex("id")).alias("ticker"))
    estimates = {
        row.ticker: row.est_rows for row in find_heavy_hitters(feed_df).collect()
    }
    assert estimates == pytest.approx({"TWO": 10_000, "THIRD": 166_650}, abs=2_500)


def test_monthly_quantile_rank_error_is_within_a_tenth_of_a_percent(spark, data_dir):
    bars = load_numbered_bars(data_dir).dropna(subset="day_growth")
    months = bars["trade_date"].map(lambda date: date.replace(day=1))
    returns = dict(list(((bars["day_growth"] - 1) * 100).groupby(months)))
    rows = approx_return_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in rows} == {
        (m, percentile) for m in returns for percentile in PERCENTILES
    }
    for month, percentile, observations, estimate in rows:
        assert observations == len(returns[month])
        assert 100 * (returns[month] < estimate).mean() <= percentile + 0.1
        assert 100 * (returns[month] <= estimate).mean() >= percentile - 0.1
