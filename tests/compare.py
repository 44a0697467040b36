"""Helpers for comparing Spark results with each other and with DuckDB results."""

import datetime as dt
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "universe",
    "feed_snapshots",
    "feed_bars",
    "feed_responses",
    "quote_bars",
    "quote_faults",
    "raw_bars",
    "raw_csv_lines",
    "stock_daily",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order and floating-point rounding."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    # Sort by floating-point columns last so rounding errors cannot change which rows are paired.
    names = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    left = _sorted_rows(actual, names)
    right = _sorted_rows(expected, names)
    mismatches = [
        (a, b) for a, b in zip(left, right) if a != b and not all(map(_is_close, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ in {names}, first {mismatches[0]}"
    assert len(left) == len(right)


def _column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).partition("[")[0] for field in table.schema}


def _sorted_rows(table: pa.Table, names: list[str]) -> list[tuple]:
    columns = (map(_sort_key, table[name].to_pylist()) for name in names)
    return sorted(zip(*columns))


def _sort_key(value) -> tuple:
    if value is None:
        return ("null", 0)
    if isinstance(value, float) and math.isnan(value):
        return ("nan", 0)
    if isinstance(value, dt.datetime) and value.tzinfo:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ("value", value)


def _is_close(left: tuple, right: tuple) -> bool:
    if isinstance(left[1], float) and isinstance(right[1], float):
        return math.isclose(left[1], right[1], rel_tol=1e-10, abs_tol=1e-10)
    return left == right
