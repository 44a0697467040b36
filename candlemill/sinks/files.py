"""Staging and CSV backup directories, each holding one batch until the next overwrites it.

Each is a :class:`VersionedFolder`, so a failed or interrupted write leaves the previous batch
readable and is safe to retry. A directory that contains unrelated files is rejected.
"""

import math
import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from candlemill.errors import StorageError
from candlemill.operators.clean import QUOTE_COLUMN_MAPPING
from candlemill.operators.ordering import add_global_position, sort_bars
from candlemill.schemas import PROCESSED_BARS, RAW_VALUES
from candlemill.storage import VersionedFolder

# Spark's defaults would trim text, escape quotes with a backslash and drop microseconds.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_stage(df: DataFrame, path: str) -> None:
    """Stage rows as Parquet for the next job, overwriting the previous batch."""
    _overwrite(df.sparkSession, df.write.format("parquet"), path)


def read_stage(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_stage`, failing if no write has completed."""
    return spark.read.schema(schema).parquet(get_current_batch_dir(spark, path))


def write_csv(processed_bars: DataFrame, path: str, ordered: bool = False) -> None:
    """Write a processed batch as CSV files with a header, overwriting the previous batch.

    With ``ordered``, the bars are sorted by symbol and date when the files are read in name order.
    """
    df = processed_bars.select(*PROCESSED_BARS.names)
    _overwrite_csv(sort_bars(df) if ordered else df, path)


def write_raw_csv(raw_bars: DataFrame, path: str) -> None:
    """Write a raw batch as CSV files with the quote sources' column names, in ingestion order."""
    df = raw_bars.orderBy("ingest_seq").select("bar_date", *RAW_VALUES, "symbol")
    _overwrite_csv(
        df.replace(math.nan, None).toDF(*QUOTE_COLUMN_MAPPING, "symbol"), path
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on any malformed record."""
    return csv_reader(spark, PROCESSED_BARS).csv(get_current_batch_dir(spark, path))


def csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a strict reader for the CSV dialect that :func:`write_csv` uses."""
    # An unquoted empty field is always null. Setting nullValue to a sentinel that cannot occur
    # prevents quoted empty strings from also being read as null.
    return spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
    )


def read_csv_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_csv`, but add each row's 1-based position across files as ``row_pos``."""
    indexed_rows = read_csv(spark, path).withColumns(
        {"run": col("_metadata.file_name"), "counter": monotonically_increasing_id()}
    )
    return add_global_position(indexed_rows, "row_pos")


def get_current_batch_dir(spark: SparkSession, path: str) -> str:
    """Return the subdirectory that holds the current version of a stage or backup."""
    current_dir = VersionedFolder(spark, path).current_folder()
    if current_dir is None:
        raise StorageError(f"{path} holds no finished stage or backup")
    return current_dir


def _overwrite_csv(df: DataFrame, path: str) -> None:
    _overwrite(df.sparkSession, df.write.format("csv").options(**_CSV_OPTIONS), path)


def _overwrite(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    versions = VersionedFolder(spark, path)
    with versions.new_version() as version_dir:
        writer.mode("append").save(version_dir)
    versions.remove_own_superseded()
