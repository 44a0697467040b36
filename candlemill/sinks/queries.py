"""Queries that write a data folder's batch to each sink and read it back."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.indicators import process
from candlemill.schemas import PROCESSED_BARS
from candlemill.sinks.files import (
    read_csv,
    read_csv_with_positions,
    read_stage,
    write_csv,
    write_stage,
)
from candlemill.sinks.parquet import ParquetHistory
from candlemill.sources.tables import Tables
from candlemill.storage import unique_shared_path


def csv_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed batch to a sorted CSV backup and read it back with row positions."""
    folder = unique_shared_path(spark, "backup")
    write_csv(
        process(Tables(spark, data_dir).raw_bars, for_sorting=True),
        folder,
        ordered=True,
    )
    return read_csv_with_positions(spark, folder)


def sink_csv_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed batch to an unsorted CSV backup (the load default) and read it back."""
    folder = unique_shared_path(spark, "backup")
    write_csv(process(Tables(spark, data_dir).raw_bars), folder)
    return read_csv(spark, folder)


def sink_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed batch to a staging folder and read it back as the load task would."""
    folder = unique_shared_path(spark, "processed")
    write_stage(process(Tables(spark, data_dir).raw_bars), folder)
    return read_stage(spark, folder, PROCESSED_BARS)


def sink_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the processed batch to a new history table and read it back."""
    history = ParquetHistory(spark, unique_shared_path(spark, "history"))
    history.append(process(Tables(spark, data_dir).raw_bars))
    return history.read()
