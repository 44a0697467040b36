from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, rand

from candlemill import ParquetHistory, StorageError, Tables
from candlemill.operators.warmup import get_warmup_bars
from candlemill.plans import expected_sql
from candlemill.plans.compaction import compute_checksum, compact, describe_layout
from candlemill.plans.corrections import merge_latest
from candlemill.plans.indicators import append_incremental, rebuild
from candlemill.schemas import BARS, PRICES
from tests.builders import day, make_feed, get_file_mtimes, make_df, raw, stored, values
from tests.compare import assert_same_rows, run_sql


def test_compaction_preserves_rows_in_fewer_sorted_files(spark, data_dir, history):
    bars_df = Tables(spark, data_dir).stock_daily
    history.append(bars_df.repartition(12), rebalance=False)
    file_count_before = len(history.read().inputFiles())
    compact(history, target_file_bytes=history.size_in_bytes() // 3)
    assert_same_rows(history.read().select(*BARS.names), bars_df)

    files = [Path(uri.removeprefix("file:")) for uri in history.read().inputFiles()]
    layout = describe_layout(history).toArrow()
    assert (
        len(layout)
        < len(files)
        == sum(layout["file_count"].to_pylist())
        < file_count_before
    )
    expected_totals = run_sql(expected_sql.YEARLY_TOTALS, data_dir)
    assert_same_rows(layout.drop_columns("file_count"), expected_totals)
    for file in files:
        keys = pq.ParquetFile(file).read(["symbol", "trade_date"])
        assert keys == keys.sort_by(
            [("symbol", "ascending"), ("trade_date", "ascending")]
        )


def test_history_below_target_size_is_compacted_into_one_file(spark, history):
    df = spark.range(200_000).toDF("symbol").withColumn("trade_date", lit(day(0)))
    history.append(df.withColumns({name: rand() for name in PRICES}), rebalance=False)
    assert history.size_in_bytes() > 5_000_000
    compact(history)
    assert len(history.read().inputFiles()) == 1


def test_compaction_with_data_loss_is_not_committed(spark, history):
    class RowDroppingHistory(ParquetHistory):
        def replace_years(self, df, check=None):
            super().replace_years(df.filter(col("close_price") > 1), check)

    history.append(stored(spark, {"A": [1, 2]}))
    with pytest.raises(StorageError, match="different rows"):
        compact(RowDroppingHistory(spark, history.path))
    assert values(history.read(), "close_price") == [1.0, 2.0]


def test_checksum_detects_value_in_wrong_column(spark):
    open_row = ("A", day(0), 1.0, None)
    high_row = ("A", day(0), None, 1.0)
    assert compute_checksum(make_df(spark, BARS, [open_row])) != compute_checksum(
        make_df(spark, BARS, [high_row])
    )


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(spark, history):
    history.append(
        make_df(
            spark, BARS, [("A", day(n), 1.0, 1.0, 1.0, 1.0, 100) for n in (-1, 0, 1)]
        )
    )
    corrected_rows = [
        (1, "A.VN", 0, 7.0, 100),
        (2, "A.VN", 0, 2.0, 100),
        (2, "A.VN", 0, 8.0, 100),
    ]
    unchanged_rows = [(2, "A.VN", -1, 1.0, 100), (2, "A.VN", 1, 1.0, 100)]
    feed_df = make_feed(
        spark, [*corrected_rows, *unchanged_rows, (1, "A.VN", 2, 3.0, 100)]
    )
    result = merge_latest(feed_df, history)
    assert (result.inserted, result.updated) == (1, 1)
    assert values(history.read(), "close_price") == [1.0, 2.0, 1.0, 3.0]
    assert [Path(folder).name for folder in history.superseded_folders()] == [
        "trade_year=2025"
    ]

    mtimes_before = get_file_mtimes(history.path)
    rerun = merge_latest(feed_df, history)
    assert (rerun.inserted, rerun.updated) == (0, 0) and get_file_mtimes(
        history.path
    ) == mtimes_before
    assert values(rerun.label(history.read()), "outcome") == ["unchanged"] * 4


def test_merge_does_not_rewrite_partitions_between_corrected_years(spark, history):
    days = range(-2000, 1, 400)
    history.append(
        make_df(spark, BARS, [("A", day(n), 1.0, 1.0, 1.0, 1.0, 100) for n in days])
    )
    merge_latest(
        make_feed(spark, [(1, "A.VN", n, 2.0, 100) for n in (-2000, 0)]), history
    )
    assert values(history.read(), "close_price") == [2.0, 1.0, 1.0, 1.0, 1.0, 2.0]
    rewritten_partitions = [
        Path(folder).name for folder in history.superseded_folders()
    ]
    assert rewritten_partitions == ["trade_year=2019", "trade_year=2025"]


def test_warmup_reads_older_bars_only_for_symbols_without_recent_bars(spark):
    closes = range(1, 900)
    history_df = stored(
        spark, {"HALTED": closes[:30], "TRADED": closes, "IDLE": closes}
    )
    batch_df = stored(
        spark, dict.fromkeys(["HALTED", "TRADED", "NEW"], [None] * 899 + [1])
    )
    counts = dict(
        get_warmup_bars(history_df, batch_df, 19).groupBy("symbol").count().collect()
    )
    assert counts.keys() == {"HALTED", "TRADED"} and all(
        19 <= n < 60 for n in counts.values()
    )


def test_incremental_append_matches_full_rebuild(spark, history):
    halted_closes = [*range(1, 20), *[None] * 500]
    history.append(stored(spark, {"HALTED": halted_closes, "TRADED": range(1, 520)}))
    batch_df = raw(
        spark, [(symbol, 519, 520.0, 100) for symbol in ("HALTED", "NEW", "TRADED")]
    )
    assert append_incremental(batch_df, history) == 3
    assert append_incremental(batch_df, history) == 0
    appended_df = history.read().filter(col("trade_date") == day(519))
    assert values(appended_df, "ma20") == [35.5, None, 510.5]

    rebuild(history.read(), history)
    assert_same_rows(history.read().filter(col("trade_date") == day(519)), appended_df)
    assert history.read().filter(col("ma20").isNotNull()).count() == 1 + 501
