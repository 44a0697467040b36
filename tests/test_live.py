"""Tests for live quote fetching, using stub sources that simulate quotes and errors."""

import sys
from itertools import pairwise
from types import SimpleNamespace

import pandas as pd
import pytest

from candlemill import (
    ExtractError,
    Fetcher,
    FetchPolicy,
    LiveQuotes,
    RunFailed,
    run_live,
)
from candlemill.plans.gaps import repair_gaps
from candlemill.sources.live import QUOTE_COLUMNS, yfinance_quotes
from candlemill.sources.responses import get_request_outcomes
from tests.builders import day, stored, universe, values

NO_DELAY_POLICY = FetchPolicy(connections=3, backoff_sec=0, pause_sec=0)


def make_scripted_source(**scripts):
    """Build a stub source that replays a scripted sequence of responses for each ticker."""
    timestamps = pd.date_range(day(0), periods=3, tz="Asia/Ho_Chi_Minh")
    quotes = pd.DataFrame(dict.fromkeys(QUOTE_COLUMNS, [10.0, None, 11.0]), timestamps)
    responses = {
        "bars": quotes,
        "empty": quotes[:0],
        "zoneless": quotes.tz_localize(None),
    }

    def fetch_quotes(ticker, start, end):
        step = scripts[ticker.removesuffix(".VN")].pop(0)
        if step == "error":
            raise ConnectionError("no answer")
        return responses[step]

    return LiveQuotes(fetch_quotes)


def test_fetch_retries_each_ticker_until_success_or_three_attempts(spark, tmp_path):
    source = make_scripted_source(
        A=["bars"],
        B=["error", "empty", "bars"],
        C=["error", "empty", "empty"],
        D=["empty", "error", "zoneless"],
    )
    universe_df = universe(spark, "A.VN", "A.VN", "B.VN", "C.VN", "D.VN", None)
    responses_df = Fetcher(source, str(tmp_path), NO_DELAY_POLICY).fetch_listed(
        universe_df, day(2)
    )
    assert (
        responses_df.count()
        == responses_df.select("response_id").distinct().count()
        == 10
    )
    outcomes = (
        get_request_outcomes(responses_df)
        .orderBy("ticker")
        .drop("request_id")
        .collect()
    )
    assert list(map(tuple, outcomes)) == [
        ("A.VN", "ok", 1, 3, None),
        ("B.VN", "ok", 3, 3, "ConnectionError: no answer"),
        ("C.VN", "empty", 3, 0, "ConnectionError: no answer"),
        (
            "D.VN",
            "failed",
            3,
            0,
            "ValueError: the timestamps of an answer need a time zone",
        ),
    ]


def test_small_universe_is_distributed_across_all_connections(spark, tmp_path):
    scripts = {f"T{n}": ["bars"] for n in range(60)}
    policy = FetchPolicy(connections=8, pause_sec=0)
    fetcher = Fetcher(make_scripted_source(**scripts), str(tmp_path), policy)
    assert (
        len(fetcher.fetch_listed(universe(spark, *scripts), day(2)).inputFiles()) == 8
    )


def test_retries_back_off_and_requests_are_throttled(spark, tmp_path):
    source = make_scripted_source(A=["error", "error", "bars"], B=["bars"])
    policy = FetchPolicy(connections=1, backoff_sec=0.1, pause_sec=0.3)
    responses_df = Fetcher(source, str(tmp_path), policy).fetch_listed(
        universe(spark, "B", "A"), day(2)
    )
    request_times = [
        row.requested_at for row in responses_df.orderBy("response_id").collect()
    ]
    delays = [
        (later - earlier).total_seconds() for earlier, later in pairwise(request_times)
    ]
    assert all(
        delay >= min_delay
        for delay, min_delay in zip(delays, [0.1, 0.2, 0.3], strict=True)
    )


def test_live_run_skips_empty_tickers_and_stores_local_dates(
    spark, tmp_path, history, backup_dir
):
    source = make_scripted_source(A=["error", "bars"], B=["empty"] * 3)
    universe_df = universe(spark, "A.VN", "B.VN")
    fetcher = Fetcher(source, str(tmp_path / "landing"), NO_DELAY_POLICY)
    report = run_live(fetcher, universe_df, day(2), history, backup_dir)
    assert (report.rows_extracted, report.rows_inserted) == (3, 2)
    assert values(history.read(), "symbol", "trade_date", "volume", "pct_change") == [
        ("A", day(0), 10, None),
        ("A", day(2), 11, 10.0),
    ]


@pytest.mark.parametrize(
    "scripts",
    [{"A": ["bars"], "B": ["error"] * 3}, {"A": ["empty"] * 3, "B": ["empty"] * 3}],
)
def test_live_run_fails_on_source_error_or_no_data(
    spark, tmp_path, history, backup_dir, scripts
):
    fetcher = Fetcher(
        make_scripted_source(**scripts), str(tmp_path / "landing"), NO_DELAY_POLICY
    )
    with pytest.raises(RunFailed) as exc_info:
        run_live(fetcher, universe(spark, *scripts), day(2), history, backup_dir)
    assert isinstance(exc_info.value.__cause__, ExtractError)
    assert history.read().isEmpty()


def test_repair_fetches_only_gap_ranges_and_reports_each_outcome(
    spark, tmp_path, history
):
    def fetch_quotes(ticker, start, end):
        (tmp_path / f"asked {ticker} {start} {end}").touch()
        if ticker == "DOWN.VN":
            raise ConnectionError("no answer")
        days = pd.date_range(start, end, tz="Asia/Ho_Chi_Minh")[:-1]
        return pd.DataFrame(dict.fromkeys(QUOTE_COLUMNS, 7), days)

    with_gaps = [1, None, 1, None, 1]
    closes = {
        "A": with_gaps,
        "DOWN": with_gaps[:3],
        "OLD": with_gaps[:3],
        "FULL": [1] * 5,
    }
    history.append(stored(spark, closes))
    fetcher = Fetcher(
        LiveQuotes(fetch_quotes), str(tmp_path / "landing"), NO_DELAY_POLICY
    )
    result = repair_gaps(
        history, universe(spark, "A.VN", "DOWN.VN", "FULL.VN"), fetcher
    )
    assert sorted(path.name for path in tmp_path.glob("asked*")) == [
        f"asked A.VN {day(1)} {day(3)}",
        f"asked DOWN.VN {day(1)} {day(1)}",
    ]
    outcomes = ["filled", "unavailable", "fetch_failed", "not_configured"]
    assert values(result.holes, "outcome") == outcomes and result.rows_inserted == 1
    assert values(history.read().where("symbol = 'A'"), "close_price") == [1, 7, 1, 1]


def test_yfinance_source_includes_end_date_and_requires_package(monkeypatch):
    stub = SimpleNamespace(
        Ticker=lambda name: SimpleNamespace(history=lambda **kw: (name, kw))
    )
    monkeypatch.setitem(sys.modules, "yfinance", stub)
    assert yfinance_quotes("A.VN", day(0), day(9)) == (
        "A.VN",
        {"start": day(0), "end": day(10)},
    )
    monkeypatch.setitem(sys.modules, "yfinance", None)
    with pytest.raises(ImportError, match="pass another source"):
        yfinance_quotes("A.VN", day(0), day(9))
