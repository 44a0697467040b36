import datetime as dt
import itertools
import math
from contextlib import suppress

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import add_months

from candlemill.functions.dates import date_of_text, months_before, to_trade_date
from candlemill.functions.numbers import round_half_even
from candlemill.functions.series import symbol_date_window, moving_average, pct_change
from candlemill.functions.symbols import symbol_of
from candlemill.schemas import DATE, DOUBLE, TEXT, schema_of
from tests.builders import day, make_df, stored, values


def apply(spark, column_fn, data_type, inputs):
    df = make_df(spark, schema_of(value=data_type), ((value,) for value in inputs))
    return [row[0] for row in df.select(column_fn("value")).collect()]


def test_rounding_matches_numpy_on_half_cents(spark):
    inputs = [n / 1000 for n in range(-3000, 9000, 5)]
    assert apply(spark, round_half_even, DOUBLE, inputs) == np.round(inputs, 2).tolist()


def test_rounding_does_not_return_negative_zero(spark):
    (zero,) = apply(spark, round_half_even, DOUBLE, [-0.001])
    assert math.copysign(1, zero) == 1


def test_symbol_of_strips_all_literal_suffixes_and_nothing_else(spark):
    expected = {
        "HVN.VN": "HVN",
        "A.VN.VN": "A",
        "a.vn": "a.vn",
        " B.VN ": " B ",
        "C.QX": "C.QX",
    }
    assert apply(spark, symbol_of, TEXT, expected) == list(expected.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_parsing_requires_full_iso_date_prefix(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = ["2025-01-02", "2025-01-02 00:00:00+07:00", "2025-01-02T23:59:59-11:00"]
    invalid = [
        None,
        "",
        "NaT",
        "2025",
        "2025-1-2",
        "2025-01-2 0",
        "2025-02-30",
        " 2025-01-02",
    ]
    assert apply(spark, date_of_text, TEXT, valid + invalid) == [day(1)] * len(
        valid
    ) + [None] * len(invalid)


def test_date_parsing_matches_python_for_two_character_mutations(spark):
    def parse_with_python(text):
        with suppress(ValueError):
            return (
                dt.date.fromisoformat(text[:10]) if text[4] == text[7] == "-" else None
            )

    inputs = [
        "".join(
            dict(zip(positions, replacements)).get(n, char)
            for n, char in enumerate("2000-02-29 00:00")
        )
        for positions in itertools.combinations(range(11), 2)
        for replacements in itertools.product("013-+ T:\tĐ", repeat=2)
    ]
    assert apply(spark, date_of_text, TEXT, inputs) == list(
        map(parse_with_python, inputs)
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
def test_trade_date_is_independent_of_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    df = spark.sql(
        "SELECT '2025-01-02 00:00:00+07:00' text, TIMESTAMP'2025-01-01 17:00:00Z' midnight,"
        " TIMESTAMP'2025-01-02 16:59:59.999999Z' late, TIMESTAMP_NTZ'2025-01-02 00:00:00' zoneless,"
        " DATE'2025-01-02' plain"
    )
    dates = df.select(
        *(to_trade_date(field.name, field.dataType) for field in df.schema)
    )
    assert set(dates.first()) == {day(1)}


def test_months_before_matches_spark_add_months(spark):
    dates = [dt.date(2023, 12, 1) + dt.timedelta(days=n) for n in range(600)]
    expected = apply(spark, lambda column: add_months(column, -3), DATE, dates)
    assert [months_before(date, 3) for date in dates] == expected


def test_moving_average_matches_pandas_across_window_sizes(spark):
    closes = np.random.default_rng(1).uniform(1, 100, 450)
    closes[230] = math.nan
    window_sizes = [1, 5, 30, 31, 47, 50, 200]
    averages = stored(spark, {"A": closes}).withColumns(
        {
            f"ma{n}": moving_average(
                "close_price", n, symbol_date_window(), decimals=None
            )
            for n in window_sizes
        }
    )
    actual = averages.orderBy("trade_date").toArrow()
    for n in window_sizes:
        np.testing.assert_allclose(
            actual[f"ma{n}"].to_numpy(), pd.Series(closes).rolling(n).mean()
        )


def test_long_moving_average_sums_closes_in_order(spark):
    closes = np.random.default_rng(2).integers(100, 10_000, 3000) / 100
    average = moving_average("close_price", 50, symbol_date_window())
    bars = stored(spark, {"A": closes}).withColumn("ma", average)
    sums = np.lib.stride_tricks.sliding_window_view(closes, 50).cumsum(axis=1)[:, -1]
    assert values(bars, "ma")[49:] == (np.rint(sums / 50 * 100) / 100).tolist()


def test_long_moving_average_is_unaffected_by_outlier_outside_window(spark):
    bars = stored(spark, {"A": [1e300] + [0.25] * 60})
    averages = values(
        bars.withColumn("ma", moving_average("close_price", 50, symbol_date_window())),
        "ma",
    )
    assert averages[50:] == [0.25] * 11


def test_moving_average_rejects_zero_window_size(spark):
    with pytest.raises(ValueError):
        moving_average("close_price", 0, symbol_date_window())


def test_pct_change_is_null_when_previous_value_is_zero(spark):
    bars = stored(spark, {"A": [2, 0, 3]}).withColumn(
        "pct", pct_change("close_price", symbol_date_window())
    )
    assert values(bars, "pct") == [None, -100.0, None]
