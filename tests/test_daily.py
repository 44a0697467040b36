from pathlib import Path

import pytest
from pyspark.sql.functions import col

from candlemill import (
    ExtractError,
    ParquetHistory,
    RunFailed,
    Tables,
    ValidationError,
    run_daily,
)
from candlemill.plans import expected_sql, queries, snapshots, staged
from candlemill.schemas import RAW_CSV_LINES, UNIVERSE
from candlemill.sinks.files import read_csv, read_stage
from tests import rough_market
from tests.builders import (
    make_feed,
    get_file_mtimes,
    make_df,
    make_schedule,
    universe,
    values,
)
from tests.compare import assert_same_rows, run_sql


def landed(spark, bars, *tickers):
    """Build the inputs for a run on day 100, whose three-month lookback starts on day 10."""
    feed_df = make_feed(spark, [(1, *bar) for bar in bars])
    return (
        feed_df,
        make_schedule(spark, {1: 100}),
        universe(spark, *(tickers or ["A.VN"])),
    )


def test_extract_writes_all_skipped_tickers_to_skipped_dir(spark, tmp_path):
    missing_tickers = {f"S{n}.VN" for n in range(100)}
    raw_dir = str(tmp_path / "raw")
    staged.extract_task(
        *landed(spark, [("A.VN", 20, 1.0, 1)], "A.VN", *missing_tickers), raw_dir
    )
    skipped_df = read_stage(spark, staged.get_skipped_dir(raw_dir), UNIVERSE)
    assert {row.ticker for row in skipped_df.collect()} == missing_tickers


def test_report_counts_raw_and_inserted_rows(spark, data_dir):
    report = queries.run_daily_etl(spark, data_dir).first()
    (expected,) = run_sql(expected_sql.DAILY_RUN_COUNTS, data_dir).to_pylist()
    assert (report.status, report.errors) == ("success", [])
    assert {name: report[name] for name in expected} == expected
    assert report.duration_sec == round(report.duration_sec, 2) > 0


@pytest.mark.parametrize(
    ("bars", "cause", "extracted"),
    [
        ([("B.VN", 21, 1.0, 1)], ExtractError, 0),
        ([("A.VN", 21, 1.0, -1)], ValidationError, 1),
    ],
)
def test_failed_run_reports_error_and_writes_nothing(
    spark, tmp_path, history, backup_dir, bars, cause, extracted
):
    run_daily(*landed(spark, [("A.VN", 20, 1.0, 1)]), history, backup_dir)
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(RunFailed) as exc_info:
        run_daily(*landed(spark, bars), history, backup_dir)
    report = exc_info.value.report
    assert isinstance(exc_info.value.__cause__, cause)
    assert (report.status, report.rows_extracted, report.rows_inserted) == (
        "failed",
        extracted,
        0,
    )
    assert len(report.errors) == 1
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_run_succeeds_when_all_rows_are_dropped(spark, history, backup_dir):
    report = run_daily(*landed(spark, [("A.VN", 20, 0.0, -1)]), history, backup_dir)
    assert (report.status, report.rows_extracted, report.rows_inserted) == (
        "success",
        1,
        0,
    )


def test_run_leaves_no_cached_dataframes(spark, history, backup_dir):
    spark.catalog.clearCache()
    run_daily(*landed(spark, [("A.VN", 20, 1.0, 1)]), history, backup_dir)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_batch_failing_validation_is_not_staged(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    processed_dir = str(tmp_path / "processed")
    assert staged.extract_task(*landed(spark, [("A.VN", 20, 1.0, -1)]), raw_dir) == 1
    with pytest.raises(ValidationError):
        staged.transform_task(spark, raw_dir, processed_dir)
    lines_df = make_df(
        spark, RAW_CSV_LINES, [(1, "raw.csv", "2025-01-02,1,1,1,1,-1,A")]
    )
    with pytest.raises(ValidationError):
        staged.transform_csv_task(lines_df, processed_dir)
    assert not Path(processed_dir).exists()


def test_catch_up_matches_sequential_daily_runs(spark, rough_dir, tmp_path):
    tables = Tables(spark, rough_dir)
    daily_history, bulk_history = (
        ParquetHistory(spark, str(tmp_path / name)) for name in ("daily", "at_once")
    )
    daily_results = {}
    for snapshot_id in rough_market.SCHEDULE:
        schedule_df = tables.feed_snapshots.filter(col("snapshot_id") <= snapshot_id)
        try:
            report = run_daily(
                tables.feed_bars,
                schedule_df,
                tables.universe,
                daily_history,
                f"{tmp_path}/a",
            )
        except RunFailed as exc:
            report = exc.report
        daily_results[snapshot_id] = (
            report.status,
            report.rows_extracted,
            report.rows_inserted,
        )

    inputs = tables.feed_bars, tables.feed_snapshots, tables.universe
    assert daily_results == {
        row.snapshot_id: (row.status, row.rows_extracted, row.rows_inserted)
        for row in snapshots.dry_run(*inputs, bulk_history.read()).collect()
    }
    result = snapshots.catch_up(*inputs, bulk_history, f"{tmp_path}/b")
    assert (
        list(result.rejected) == [11]
        and result.rows_inserted == daily_history.read().count()
    )
    assert_same_rows(bulk_history.read(), daily_history.read())
    assert_same_rows(
        *(read_csv(spark, f"{tmp_path}/{name}").drop("loaded_at") for name in "ab")
    )


def test_backfill_is_idempotent(spark, history):
    bars = [(1, "A.VN", 0, 1.0, 1), (2, "A.VN", 0, 2.0, -1), (2, "A.VN", 1, 2.0, 1)]
    inputs = (
        make_feed(spark, [*bars, (3, "A.VN", 1, 3.0, 1)]),
        universe(spark, "A.VN"),
        history,
    )
    first_result = snapshots.backfill(*inputs)
    assert (first_result.rows_inserted, list(first_result.rejected)) == (2, [2])
    assert snapshots.backfill(*inputs).rows_inserted == 0
    assert values(history.read(), "pct_change") == [None, 200.0]
