import csv
import math
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from candlemill import StorageError, storage
from candlemill.operators.indicators import process
from candlemill.schemas import PROCESSED_BARS, RAW_BARS
from candlemill.sinks.files import (
    read_csv,
    read_csv_with_positions,
    read_stage,
    write_csv,
    write_stage,
)
from candlemill.sources.csv_files import HEADER, parse_lines, read_lines, read_processed
from tests.builders import raw, values
from tests.compare import assert_same_rows

# Synthetic symbols that a naive CSV round trip would corrupt.
EDGE_CASE_STRINGS = [
    *("", None, "null", " A ", "#A", "Đ"),
    *("A,B", 'A"B', '"', "A\\", '\\"'),
    *("A\nB", "A\r\nB", "\r"),
]


def test_backup_round_trip_preserves_all_values(spark, backup_dir):
    closes = [0.1 + 0.2, 1e-300, 1e300, math.inf]
    bars = [
        (symbol, n or None, c, 2**63 - 1)
        for symbol in EDGE_CASE_STRINGS
        for n, c in enumerate(closes)
    ]
    batch = process(raw(spark, bars))
    write_csv(batch, backup_dir)
    assert_same_rows(read_csv(spark, backup_dir), batch)


def test_sorted_backup_is_ordered_across_files(spark, configure, backup_dir):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    bars = [(f"S{n * 7 % 40:02}", n // 40, 1.0, 1) for n in range(400)]
    write_csv(process(raw(spark, bars)), backup_dir, ordered=True)
    files = sorted(Path(backup_dir).rglob("*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    keys = [(row["symbol"], row["trade_date"]) for row in rows]
    assert len(files) > 1 and keys == sorted(keys) and len(keys) == 400
    assert values(read_csv_with_positions(spark, backup_dir), "row_pos") == list(
        range(1, 401)
    )


def test_backup_fully_overwrites_previous_version(spark, backup_dir):
    for bars in ([("OLD", 0, 1.0, 1)], [("NEW", 0, 1.0, 1)], []):
        write_csv(process(raw(spark, bars)), backup_dir)
        assert values(read_csv(spark, backup_dir), "symbol") == [bar[0] for bar in bars]
    assert len(list(Path(backup_dir).iterdir())) == 1


def test_backup_from_previous_run_is_superseded_but_not_deleted(
    spark, backup_dir, monkeypatch
):
    write_csv(process(raw(spark, [("OLD", 0, 1.0, 1)])), backup_dir)
    monkeypatch.setattr(storage, "_own_folders", set())
    write_csv(process(raw(spark, [("NEW", 0, 1.0, 1)])), backup_dir)
    assert values(read_processed(spark, backup_dir), "symbol") == ["NEW"]
    (superseded_dir,) = storage.VersionedFolder(spark, backup_dir).superseded_folders()
    assert values(read_processed(spark, superseded_dir), "symbol") == ["OLD"]


def test_failed_write_leaves_previous_backup_readable(spark, backup_dir):
    batch = process(raw(spark, [("OLD", 0, 1.0, 1)]))
    write_csv(batch, backup_dir)
    with pytest.raises(Exception, match="made-up failure"):
        write_csv(batch.filter(raise_error("made-up failure").isNull()), backup_dir)
    assert values(read_csv(spark, backup_dir), "symbol") == ["OLD"]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(StorageError):
        write_stage(raw(spark, []), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_stage_rejects_uncommitted_output(spark, tmp_path):
    stage_dir = str(tmp_path / "stage")
    raw(spark, [("A", 0, 1.0, 1)]).write.parquet(stage_dir)
    with pytest.raises(StorageError):
        read_stage(spark, stage_dir, RAW_BARS)


def test_external_processed_files_are_parsed_strictly(spark, tmp_path):
    def write_and_read(volume, header=PROCESSED_BARS.names):
        line = f"2025-01-02,1.0,1.0,,1.0,{volume},A,,,,,NEUTRAL,2025-01-02 18:00:00"
        (tmp_path / "bars.csv").write_text(
            f"{','.join(header)}\n{line}\n", newline="\r\n"
        )
        return read_processed(spark, str(tmp_path / "bars.csv")).first()

    assert (
        write_and_read("1000.0").volume,
        write_and_read("").volume,
        write_and_read(7).loaded_at.hour,
    ) == (1000, None, 18)
    with pytest.raises(Exception, match="not a whole volume"):
        write_and_read("310.5")
    with pytest.raises(Exception, match="header"):
        write_and_read(7, header=reversed(PROCESSED_BARS.names))


def test_lines_are_numbered_in_file_order_even_when_files_are_split(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for filename, line_numbers in {"b.csv": range(30, 900), "a.csv": range(30)}.items():
        (tmp_path / filename).write_text("".join(f"line {n}\r\n" for n in line_numbers))
    lines = read_lines(spark, str(tmp_path)).collect()
    assert sorted((row.line_id, row.line_text) for row in lines) == [
        (n + 1, f"line {n}") for n in range(900)
    ]


def test_only_lines_matching_schema_are_well_formed(spark, tmp_path):
    # Synthetic lines: valid ones mapped to their expected volume, then deliberately malformed ones.
    expected_volumes = {
        "d,1,1,1,1,1000.0,A": 1000,
        f"d,1,1,1,1,{2**53 + 1}.0,A": 2**53 + 1,
        'd,1,1,1,"1",7,"A,B"': 7,
        "d,,,,,,": None,
    }
    malformed = [
        "d,1,1,1,1,310.5,A",
        'd,1,1,1,1,"1,200",A',
        "d,1,1,1,1,1,200,A",
        f"d,1,1,1,1,{2**63},A",
        "d,1,1,1,1 ₫,7,A",
        "d,1,1,1,NaN,7,A",
        'd,1,1,1,1,7,"A',
        "d,1,1",
    ]
    (tmp_path / "raw.csv").write_text(
        "\n".join([HEADER, "", *expected_volumes, *malformed]), "utf-8"
    )
    parsed = parse_lines(read_lines(spark, str(tmp_path))).orderBy("line_id").collect()
    assert [(row.well_formed, row.bar_volume) for row in parsed] == [
        *((True, volume) for volume in expected_volumes.values()),
        *[(False, None)] * len(malformed),
    ]
