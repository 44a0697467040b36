from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from candlemill import ParquetHistory, StorageError, Tables
from candlemill.operators.keys import DateSpan
from candlemill.schemas import BARS
from candlemill.sinks.parquet import KeyedStateTable, StateTable
from candlemill.storage import (
    CHECKPOINT_DIR_SETTING,
    unique_shared_path,
    scratch_folder,
    ensure_shared_root,
)
from tests.builders import day, make_df, stored, values


def bars(spark, *closes_by_day):
    rows = [("A", n if n is None else day(n), c, c, c, c, 1) for n, c in closes_by_day]
    return make_df(spark, BARS, rows)


def inject_failure(df):
    return df.repartition(2).withColumn(
        "volume", raise_error("made-up failure").cast("long")
    )


def test_shared_paths_are_unique_and_under_session_root(spark):
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or ensure_shared_root(spark)
    assert (
        root.rstrip("/")
        in unique_shared_path(spark, "x")
        != unique_shared_path(spark, "x")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match=CHECKPOINT_DIR_SETTING):
        ensure_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_folder_is_removed_on_error(spark):
    with pytest.raises(KeyError), scratch_folder(spark) as folder:
        local_path = Path(folder.removeprefix("file:"))
        assert local_path.is_dir()
        raise KeyError
    assert not local_path.exists() and local_path.parent.exists()


def test_missing_history_reads_as_empty(history):
    assert history.read().count() == 0
    assert history.read(DateSpan(day(0), day(1))).columns == history.schema.names


def test_replace_years_preserves_other_partitions_and_allows_later_appends(
    spark, history
):
    history.append(bars(spark, (None, 1.0), (-1, 2.0), (0, 3.0)))
    history.replace_years(bars(spark, (None, 10.0), (0, 30.0)))
    history.append(bars(spark, (-2, 4.0), (1, 5.0), (400, 6.0)))
    history.append(bars(spark, (None, 7.0)).withColumn("symbol", lit("B")))
    assert values(history.read(), "close_price") == [
        10.0,
        4.0,
        2.0,
        30.0,
        5.0,
        6.0,
        7.0,
    ]
    superseded = [Path(folder).parent.name for folder in history.superseded_folders()]
    assert superseded == ["version=0", "version=0"]


def test_replace_years_leaves_history_unchanged_on_write_or_validation_failure(
    spark, history
):
    history.append(bars(spark, (0, 1.0)))

    def fail_validation(written_df):
        assert values(written_df, "close_price") == [2.0]
        raise StorageError("refused")

    with pytest.raises(StorageError, match="refused"):
        history.replace_years(bars(spark, (0, 2.0)), fail_validation)
    with pytest.raises(Exception, match="made-up failure"):
        history.replace_years(inject_failure(bars(spark, (0, 3.0))))
    assert values(history.read(), "close_price") == [1.0]
    history.replace_years(bars(spark, (0, 4.0)))
    assert values(history.read(), "close_price") == [4.0]


def test_read_with_date_span_prunes_other_year_partitions(spark, history):
    history.append(bars(spark, (None, 1.0), (-1, 2.0), (0, 3.0), (1, 4.0)))
    for file in Path(history.path).glob("*/trade_year=2024/*.parquet"):
        file.write_text("corrupted on purpose")
    assert values(history.read(DateSpan(day(1), day(9))), "close_price") == [4.0]
    assert values(history.read(DateSpan(None, None, undated=True)), "close_price") == [
        1.0
    ]


def test_tables_reads_current_history_version_from_data_dir(spark, tmp_path):
    history = ParquetHistory(spark, f"{tmp_path}/stock_daily.parquet")
    history.append(bars(spark, (0, 1.0)))
    history.replace_years(bars(spark, (0, 2.0)))
    assert values(Tables(spark, str(tmp_path)).stock_daily, "close_price") == [2.0]


def test_state_table_reads_latest_committed_version(spark, tmp_path):
    table = StateTable(spark, str(tmp_path / "state"), BARS)
    assert table.read().count() == 0
    table.replace(stored(spark, {"A": [1]}))
    table.replace(table.read().withColumn("close_price", col("close_price") + 1))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(inject_failure(table.read()))
    assert values(table.read(), "close_price") == [2.0]
    assert len(table.superseded_folders()) == 1


def test_state_table_retains_only_recent_versions_of_current_run(spark, tmp_path):
    table = StateTable(spark, str(tmp_path), BARS, retained=1)
    for close in range(1, 5):
        table.replace(stored(spark, {"A": [close]}))
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "version=3",
        "version=4",
    ]


def test_keyed_state_table_upserts_and_compacts_deltas(spark, tmp_path):
    table = KeyedStateTable(spark, str(tmp_path), BARS, "symbol", max_deltas=2)
    expected = {}
    for close, symbol in enumerate("ABACBAD", 1):
        table.update(stored(spark, {symbol: [close]}))
        expected[symbol] = close
        assert values(table.read(), "symbol", "close_price") == sorted(expected.items())
    assert len(list(tmp_path.iterdir())) == 4
