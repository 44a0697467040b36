"""Tests for the physical plan properties that jobs need to scale to 1000x the data volume."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import col, concat, lit, rand, when

from candlemill import Tables
from candlemill.analytics import queries as analytics
from candlemill.analytics.performance import worst_drawdowns
from candlemill.analytics.signals import current_signals
from candlemill.analytics.smoothing import macd
from candlemill.operators.clean import to_bars
from candlemill.operators.extract import filter_listed
from candlemill.operators.indicators import process
from candlemill.operators.ordering import sort_bars
from candlemill.plans import queries as plans
from candlemill.plans import snapshots
from candlemill.plans.corrections import get_latest_versions
from candlemill.quality import queries as quality
from candlemill.quality.batches import find_rejected_rows
from candlemill.sinks.bucketed import save_bucketed_by_symbol
from candlemill.sources import queries as sources
from candlemill.streaming.monitors import find_price_mismatches
from tests import builders
from tests.compare import assert_same_rows
from tests.plans import get_final_plan, max_shuffle_rows

# Makes a few megabytes behave like a table too large to broadcast, with one skewed partition.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange (?:hash|range)partitioning", plan))


@pytest.fixture
def flooded(spark):
    """Return a skewed raw batch in which one key accounts for a third of the rows."""
    symbol = when(col("id") % 3 == 0, "HOT").otherwise(
        concat(lit("S"), col("id") % 20_000)
    )
    return spark.range(90_000, numPartitions=8).select(
        col("id").alias("ingest_seq"),
        lit("2025-01-02").alias("bar_date"),
        *(rand(1).alias(f"bar_{price}") for price in ("open", "high", "low", "close")),
        col("id").alias("bar_volume"),
        symbol.alias("symbol"),
    )


def test_process_partially_deduplicates_before_first_shuffle(flooded):
    plan = get_final_plan(process(flooded))
    assert "partial_min_by" in plan.rpartition("Exchange")[2]
    assert count_shuffles(plan) == 2 and plan.count("Window [") == 1
    assert "SortAggregate" not in plan and "Python" not in plan


def test_process_for_sorting_avoids_extra_shuffle(flooded):
    assert (
        count_shuffles(get_final_plan(sort_bars(process(flooded, for_sorting=True))))
        == 2
    )


def test_filter_listed_uses_skew_join_when_universe_is_too_large_to_broadcast(
    flooded, configure
):
    configure(LARGE_SCALE_CONFIG)
    feed_df = flooded.withColumnRenamed("symbol", "ticker")
    plan = get_final_plan(filter_listed(feed_df, feed_df.select("ticker")))
    assert "skew=true" in plan and "Broadcast" not in plan


def test_find_rejected_rows_uses_skew_join(flooded, configure):
    configure(LARGE_SCALE_CONFIG)
    assert "skew=true" in get_final_plan(find_rejected_rows(to_bars(flooded)))


def test_find_price_mismatches_uses_skew_join(flooded, configure):
    configure(LARGE_SCALE_CONFIG)
    feed_df = flooded.withColumnRenamed("symbol", "ticker").withColumn(
        "snapshot_id", lit(1)
    )
    history_df = to_bars(flooded).filter(
        "ingest_seq = 0 OR ingest_seq < 20000 AND symbol != 'HOT'"
    )
    assert "skew=true" in get_final_plan(find_price_mismatches(feed_df, history_df))


def test_get_latest_versions_does_not_sort(flooded):
    bars_df = to_bars(flooded).withColumn("snapshot_id", col("ingest_seq") % 7)
    assert "Sort" not in get_final_plan(get_latest_versions(bars_df))


@pytest.mark.parametrize("query", [plans.replay_schedule, quality.extract_summary])
def test_feed_is_aggregated_before_any_shuffle(spark, sample_dir, configure, query):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    feed_row_count = Tables(spark, sample_dir).feed_bars.count()
    assert 0 < max_shuffle_rows(query(spark, sample_dir)) < feed_row_count / 15


def test_catch_up_shuffles_bars_once_for_all_snapshots(
    spark, history, backup_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tickers, captured_plans = ("A.VN", "B.VN"), []
    bars = [
        (snapshot_id, ticker, n, float(snapshot_id), 1)
        for snapshot_id in (1, 2)
        for ticker in tickers
        for n in range(snapshot_id)
    ]
    inputs = builders.make_feed(spark, bars), builders.make_schedule(
        spark, {1: 0, 2: 1}
    )

    def capture_plan(df, *_):
        captured_plans.append(get_final_plan(df))
        return mock.DEFAULT

    insert_spy = mock.Mock(wraps=snapshots.insert_absent, side_effect=capture_plan)
    with mock.patch.object(snapshots, "insert_absent", insert_spy):
        snapshots.catch_up(
            *inputs, builders.universe(spark, *tickers), history, backup_dir
        )
    (plan,) = captured_plans
    assert len(re.findall(r"- Exchange hashpartitioning\(.*symbol", plan)) == 1
    assert "SortMergeJoin" not in plan
    assert builders.values(history.read(), "close_price") == [1.0, 2.0, 1.0, 2.0]


def test_catch_up_deduplicates_before_any_shuffle(spark, history, backup_dir):
    # "HOT" and "HOT.VN" map to the same symbol. "HOT.VN.VN" would too, but is not in the universe.
    leading_rows = [
        (1, "HOT.VN.VN", 0, 9.0, 1),
        (1, "HOT.VN", 0, -1.0, 1),
        (1, "HOT", 1, 7.0, 1),
    ]
    duplicate_rows = [(1, "HOT.VN", n % 3, 1.0 + n, 1) for n in range(60_000)]
    trailing_rows = [
        (1, "HOT", 2, 8.0, 1),
        (1, None, 0, 1.0, 1),
        (2, "HOT.VN", 0, 5.0, -1),
    ]
    inputs = (
        builders.make_feed(spark, leading_rows + duplicate_rows + trailing_rows),
        builders.make_schedule(spark, {1: 2, 2: 3}),
        builders.universe(spark, "HOT.VN", "HOT", None),
    )
    with mock.patch.object(snapshots, "process", wraps=process) as process_spy:
        result = snapshots.catch_up(*inputs, history, backup_dir)
    assert (
        max_shuffle_rows(process(*process_spy.call_args.args, within=["snapshot_id"]))
        < 1_000
    )
    assert list(result.rejected) == [2]
    assert builders.values(history.read(), "close_price") == [1.0, 7.0, 3.0]


@pytest.mark.parametrize(
    "query",
    [
        analytics.latest_signals,
        analytics.signal_crossovers,
        analytics.signal_backtest,
        analytics.trailing_stop_trades,
        analytics.ema_macd,
        analytics.volatility_bands,
        analytics.yearly_extremes,
        analytics.max_drawdown,
        quality.price_outliers,
    ],
    ids=lambda query: query.__name__,
)
def test_time_series_query_reads_three_columns_and_shuffles_once(
    spark, sample_dir, query
):
    plan = get_final_plan(query(spark, sample_dir))
    assert count_shuffles(plan) == 1 and "SinglePartition" not in plan
    assert (
        "ReadSchema: struct<symbol:string,trade_date:date,close_price:double>" in plan
    )


def test_time_series_queries_on_bucketed_history_do_not_shuffle(spark, sample_dir):
    history_df = Tables(spark, sample_dir).stock_daily
    bucketed_df = save_bucketed_by_symbol(history_df, "bars_by_symbol")
    for analysis in (current_signals, macd, worst_drawdowns):
        assert "Exchange" not in get_final_plan(analysis(bucketed_df))
        assert_same_rows(analysis(bucketed_df), analysis(history_df))


def test_return_vectors_are_never_broadcast(spark, sample_dir):
    plan = get_final_plan(analytics.correlated_pairs(spark, sample_dir))
    assert (
        plan.count("SortMergeJoin [symbol") == 2
        and "BroadcastHashJoin [symbol" not in plan
    )


@pytest.mark.parametrize("query", [analytics.top_movers, sources.fetch_symbol_history])
def test_rank_limit_is_applied_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(query(spark, sample_dir))
    )
