import json

import pandas as pd
import pytest

from candlemill import ParquetHistory, Tables
from candlemill.catalog import all_queries
from candlemill.cli import main
from candlemill.schemas import UNIVERSE
from candlemill.sinks.database import embedded_database
from candlemill.sinks.files import read_stage
from candlemill.sources import live
from candlemill.sources.csv_files import HEADER
from candlemill.streaming.landing import write_landing
from tests import rough_market
from tests.builders import universe, values
from tests.compare import assert_same_rows


@pytest.fixture
def run(spark, rough_dir, tmp_path):
    """Return a CLI runner that expands {data} and {tmp} to the test's directories."""
    return lambda command: main(command.format(data=rough_dir, tmp=tmp_path).split())


def test_staged_tasks_produce_same_history_as_single_run(spark, run, tmp_path, capsys):
    assert run("run --data-dir {data} --history {tmp}/a --backup {tmp}/backup") == 0
    report = json.loads(capsys.readouterr().out)
    assert run("extract --data-dir {data} --raw {tmp}/raw") == 0
    assert run("transform --raw {tmp}/raw --processed {tmp}/processed") == 0
    assert (
        run("load --processed {tmp}/processed --history {tmp}/b --backup {tmp}/backup")
        == 0
    )
    single_run_df, staged_df = (
        ParquetHistory(spark, f"{tmp_path}/{name}").read() for name in "ab"
    )
    assert single_run_df.count() == report["rows_inserted"] > 0
    assert_same_rows(staged_df, single_run_df)


def test_live_source_produces_same_history_for_all_load_paths(
    spark, run, tmp_path, capsys, monkeypatch
):
    def fake_quotes(ticker, start, end):
        dates = pd.date_range(start, end, tz="Asia/Ho_Chi_Minh")
        return pd.DataFrame(dict.fromkeys(live.QUOTE_COLUMNS, range(len(dates))), dates)

    monkeypatch.setattr(live, "yfinance_quotes", fake_quotes)
    universe(spark, "A.VN", "B.VN").write.parquet(f"{tmp_path}/universe.parquet")
    live_args = "--data-dir {tmp} --landing {tmp}/landing --lookback-months 1 --as-of 2025-03-01"
    for command in (
        "run-live --history {tmp}/a --backup {tmp}/backup " + live_args,
        "extract-live --raw {tmp}/raw " + live_args,
        "transform --raw {tmp}/raw --processed {tmp}/processed",
        "load --processed {tmp}/processed --history {tmp}/b --backup {tmp}/backup",
        "fetch " + live_args,
        "archive --landing {tmp}/landing --data-dir {tmp}",
        "backfill --data-dir {tmp} --history {tmp}/c",
    ):
        assert run(command) == 0
    assert list(map(json.loads, capsys.readouterr().out.splitlines()[1:])) == [
        {"rows_extracted": 58},
        {"rows_processed": 56},
        {"rows_inserted": 56},
        {"attempts": 2},
        {"snapshot_id": 1, "rows_landed": 58},
        {"rows_inserted": 56, "rejected": {}},
    ]
    single_run_df, *other_dfs = (
        ParquetHistory(spark, f"{tmp_path}/{name}").read() for name in "abc"
    )
    for other_df in other_dfs:
        assert_same_rows(other_df, single_run_df)


def test_failed_run_prints_report_and_exits_with_1(spark, run, tmp_path, capsys):
    rough_market.write(tmp_path, universe=[("UNKNOWN.VN",)])
    assert (
        run(
            "--log-dir {tmp}/logs run --data-dir {tmp} --history {tmp}/h --backup {tmp}/b"
        )
        == 1
    )
    assert json.loads(capsys.readouterr().out)["status"] == "failed"
    assert f"{tmp_path}/b-skipped" in next((tmp_path / "logs").iterdir()).read_text()
    assert (
        read_stage(spark, f"{tmp_path}/b-skipped", UNIVERSE).first().ticker
        == "UNKNOWN.VN"
    )


def test_csv_staging_preserves_all_bars(spark, run, sample_dir, tmp_path):
    for command in (
        f"run --data-dir {sample_dir} --history {tmp_path}/a --backup {tmp_path}/backup",
        f"extract-csv --data-dir {sample_dir} --raw {tmp_path}/raw",
        "transform-csv --raw {tmp}/raw --processed {tmp}/processed",
        "load-csv --processed {tmp}/processed --history {tmp}/b",
    ):
        assert run(command) == 0
    assert_same_rows(
        *(ParquetHistory(spark, f"{tmp_path}/{name}").read() for name in "ab")
    )


def test_csv_files_load_into_database_end_to_end(spark, run, tmp_path):
    (tmp_path / "raw.csv").write_text(
        f"{HEADER}\n2025-01-02,1,1,1,1,1000.0,A\n2025-01-03,1,1\n"
    )
    assert run("transform-csv --raw {tmp}/raw.csv --processed {tmp}/processed") == 0
    with embedded_database(spark) as url:
        assert run(f"create-table --jdbc-url {url}") == 0
        assert run(f"load-csv --processed {tmp_path}/processed --jdbc-url {url}") == 0
        assert values(spark.read.jdbc(url, "stock_daily"), "symbol", "volume") == [
            ("A", 1000)
        ]


def test_stream_matches_catch_up(spark, run, rough_dir, tmp_path):
    write_landing(Tables(spark, rough_dir).feed_bars, f"{tmp_path}/landing")
    base_args = "--data-dir {data} --backup {tmp}/backup"
    assert run("catch-up --history {tmp}/a " + base_args) == 0
    assert (
        run(
            "stream --history {tmp}/b --landing {tmp}/landing --progress {tmp}/p "
            + base_args
        )
        == 0
    )
    assert_same_rows(
        *(ParquetHistory(spark, f"{tmp_path}/{name}").read() for name in "ab")
    )


def test_maintenance_commands_succeed_on_same_history(run, history):
    for command in (
        "backfill --data-dir {data} --history {tmp}/history",
        "merge --data-dir {data} --history {tmp}/history",
        "rebuild --history {tmp}/history",
        "compact --history {tmp}/history",
    ):
        assert run(command) == 0
    assert set(values(history.read(), "signal")) == {"BUY", "SELL", "NEUTRAL"}


def test_queries_can_be_listed_and_saved(spark, run, tmp_path, capsys):
    assert run("list-queries") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    assert run("query latest_signals --data-dir {data} --output {tmp}/out") == 0
    assert "bars_held" in spark.read.parquet(f"{tmp_path}/out").columns
