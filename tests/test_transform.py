import datetime as dt
import logging
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc
from candlemill.operators.clean import to_bars
from candlemill.operators.indicators import process
from candlemill.operators.ordering import sort_bars
from candlemill.quality.batches import find_rejected_rows
from tests.builders import day, raw, values
from tests.compare import assert_same_rows

DIRTY_BARS = [
    ("AAA", 2, 110.0, 200),
    ("AAA", 1, 100.0, 100),
    ("AAA", 2, 999.0, 900),
    ("AAA", 5, None, 100),
    ("AAA", 6, math.nan, 100),
    ("AAA", 7, 120.0, None),
    ("AAA", 8, 0.0, 100),
    ("AAA", 9, -5.0, 100),
    ("AAA", 9, 99.0, 0),
]

CLOSES_BY_SYMBOL = {
    "UP": [100.0 + n for n in range(25)],
    "DOWN": [200.0 - n for n in range(25)],
    "FLAT": [50.0] * 25,
    "NEAR": [50.0] * 19 + [50.02],
    "SHORT": [10.0] * 4,
}

RUN_TIME = dt.datetime(2025, 3, 9, 2, 30, 0, 123456)


def test_moving_averages_require_full_windows_and_signal_uses_rounded_values(spark):
    bars = [
        (s, n, c, 1000 + 10 * n)
        for s, closes in CLOSES_BY_SYMBOL.items()
        for n, c in enumerate(closes)
    ]
    indicators = {
        (row.symbol, row.trade_date): (
            row.pct_change,
            row.ma5,
            row.ma20,
            row.vol_ma5,
            row.signal,
        )
        for row in process(raw(spark, bars)).collect()
    }
    assert indicators["UP", day(3)] == (0.98, None, None, None, "NEUTRAL")
    assert indicators["UP", day(4)] == (0.97, 102.0, None, 1020.0, "NEUTRAL")
    assert indicators["UP", day(18)] == (0.85, 116.0, None, 1160.0, "NEUTRAL")
    assert indicators["UP", day(19)] == (0.85, 117.0, 109.5, 1170.0, "BUY")
    assert indicators["DOWN", day(19)] == (-0.55, 183.0, 190.5, 1170.0, "SELL")
    assert indicators["FLAT", day(19)] == (0.0, 50.0, 50.0, 1170.0, "NEUTRAL")
    assert indicators["NEAR", day(19)] == (0.04, 50.0, 50.0, 1170.0, "NEUTRAL")
    assert indicators["SHORT", day(3)] == (0.0, None, None, None, "NEUTRAL")


def test_null_date_sorts_last_and_null_symbol_has_no_indicators(spark):
    bars = [("A", None, 3.0, 1), ("A", 0, 2.0, 1), (None, 0, 2.0, 1), (None, 1, 3.0, 1)]
    changes = {
        (r.symbol, r.trade_date): r.pct_change
        for r in process(raw(spark, bars)).collect()
    }
    assert {key: change for key, change in changes.items() if change} == {
        ("A", None): 50.0
    }
    assert len(changes) == 4


def test_loaded_at_is_preserved_in_session_time_zone_dst_gap(spark):
    assert set(
        values(process(raw(spark, DIRTY_BARS), loaded_at=RUN_TIME), "loaded_at")
    ) == {RUN_TIME}


def test_sort_bars_orders_by_code_point_with_nulls_last(spark):
    keys = [
        ("B", 1),
        ("B", None),
        ("a", 0),
        ("\uff21", 0),
        ("\U0001d400", 0),
        (None, 0),
    ]
    bars_df = to_bars(
        raw(spark, [(*key, 1.0, 1) for key in reversed(keys)])
    ).repartition(3)
    assert [row.ingest_seq for row in sort_bars(bars_df).collect()] == [
        5,
        4,
        3,
        2,
        1,
        0,
    ]


bars_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", None]),
        st.one_of(st.none(), st.integers(0, 30)),
        st.one_of(st.sampled_from([None, math.nan]), st.integers(-2, 40).map(float)),
        st.one_of(st.none(), st.integers(0, 9)),
    ),
    min_size=40,
    max_size=150,
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(bars=bars_strategy)
def test_valid_and_rejected_rows_reconcile_with_input_regardless_of_partitioning(
    spark, bars
):
    batch_df = raw(spark, bars)
    processed = process(batch_df, loaded_at=RUN_TIME).toArrow()
    assert len(processed) + find_rejected_rows(to_bars(batch_df)).count() == len(bars)
    reordered_df = batch_df.repartition(5).sortWithinPartitions(desc("ingest_seq"))
    assert_same_rows(process(reordered_df, loaded_at=RUN_TIME), processed)
