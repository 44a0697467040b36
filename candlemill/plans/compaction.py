"""Compact the small files produced by daily appends."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnull, xxhash64, year

from candlemill.errors import StorageError
from candlemill.operators.ordering import key_order
from candlemill.sinks.parquet import ParquetHistory

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(
    history: ParquetHistory, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite a history into files of about the target size, each a sorted key range of one year.

    Rows are range-partitioned by year, symbol and date, so a large year is spread across as many
    tasks as needed. The new files replace the old ones only if their checksums match.
    """
    df = history.read()
    expected_checksum = compute_checksum(df)

    def verify_checksum(compacted_df: DataFrame) -> None:
        if compute_checksum(compacted_df) != expected_checksum:
            raise StorageError(
                f"the compacted copy of {history.path} holds different rows"
            )

    num_partitions = max(math.ceil(history.size_in_bytes() / target_file_bytes), 1)
    repartitioned_df = df.repartitionByRange(
        num_partitions, year("trade_date"), *key_order()
    )
    history.replace_years(repartitioned_df, verify_checksum)


def compute_checksum(df: DataFrame) -> Row:
    """Return the row count and sum of row hashes, for comparing tables without shuffling them."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = xxhash64(*df.columns, *(isnull(name) for name in df.columns))
    return df.agg(count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()


def describe_layout(history: ParquetHistory) -> DataFrame:
    """Return the row, symbol and file counts, total volume and date range of each year partition."""
    file_symbol_stats = (
        history.read_with_layout()
        .groupBy("trade_year", "file_path", "symbol")
        .agg(
            count("*").alias("rows"),
            F.sum("volume").alias("volume"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    return file_symbol_stats.groupBy("trade_year").agg(
        F.sum("rows").alias("row_count"),
        count_distinct("symbol").alias("symbols"),
        F.sum("volume").alias("total_volume"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        count_distinct("file_path").alias("file_count"),
    )
