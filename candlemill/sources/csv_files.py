"""Readers for external CSV files: raw bars, validated line by line, and processed bars.

Volumes are read as strings first. Programs that store them as floats write "1000.0", which an
integer column rejects, while a floating-point column would lose precision on large volumes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_csv,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    substring_index,
    when,
)

from candlemill.operators.ordering import add_global_position
from candlemill.schemas import (
    DOUBLE,
    PROCESSED_BARS,
    RAW_BARS,
    RAW_PRICES,
    TEXT,
    schema_of,
)
from candlemill.sinks.files import csv_reader, get_current_batch_dir
from candlemill.storage import VersionedFolder

# Header line of every raw bar file.
HEADER = "Date,Open,High,Low,Close,Volume,symbol"

LINE_SCHEMA = schema_of(
    bar_date=TEXT, **dict.fromkeys(RAW_PRICES, DOUBLE), bar_volume=TEXT, symbol=TEXT
)

# Spark's CSV parser is too permissive to validate a line by itself: it accepts "NaN" and "12d" as
# numbers and tolerates unterminated quotes. These patterns define the valid field formats.
_TEXT_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_INTEGER_PATTERN = r"[+-]?\d++(?:\.0*+)?"


def _numeric_field_pattern(pattern: str) -> str:
    return f'(?:{pattern}|"(?:{pattern})?"|)'


_FIELD_PATTERNS = [
    _TEXT_FIELD_PATTERN,
    *[_numeric_field_pattern(_DECIMAL_PATTERN)] * 4,
    _numeric_field_pattern(_INTEGER_PATTERN),
    _TEXT_FIELD_PATTERN,
]
_LINE_PATTERN = rf"\A{','.join(_FIELD_PATTERNS)}\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id``, ``file_name`` and ``line_text``.

    ``line_id`` is sequential across files in name order, even when a large file is split.
    """
    lines = spark.read.text(_resolve_input_path(spark, path)).select(
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line_text"),
        struct("_metadata.file_path", "_metadata.file_block_start").alias("run"),
        monotonically_increasing_id().alias("counter"),
    )
    return add_global_position(lines, "line_id").select(
        "line_id", "file_name", "line_text"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into typed columns, with a ``well_formed`` flag for schema validity.

    Headers and empty lines are skipped. A line is well formed if it has seven fields, its prices
    are decimal numbers and its volume fits in a 64-bit integer; any field may be empty.
    All seven fields are null for malformed lines.
    """
    text = col("line_text")
    fields = from_csv(text, LINE_SCHEMA.simpleString(), {"escape": '"'})
    # The generator blocks predicate pushdown, so downstream filters don't parse each line again.
    line = explode(array(when(text.rlike(_LINE_PATTERN), fields)))
    parsed_df = lines.filter(~text.isin("", HEADER)).select(
        "line_id", "file_name", line.alias("line")
    )
    columns = {name: col("line")[name] for name in LINE_SCHEMA.names}
    volume = _parse_integer(columns["bar_volume"])
    is_valid = col("line").isNotNull() & (
        columns["bar_volume"].isNull() | volume.isNotNull()
    )
    columns["bar_volume"] = volume
    return parsed_df.select(
        "line_id",
        "file_name",
        is_valid.alias("well_formed"),
        *(when(is_valid, column).alias(name) for name, column in columns.items()),
    )


def select_well_formed_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed rows from :func:`parse_lines` as raw bars, sequenced in file order."""
    valid_df = parsed_df.filter("well_formed").withColumnRenamed(
        "line_id", "ingest_seq"
    )
    return valid_df.select(*RAW_BARS.names)


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read processed bars from CSV, failing on a malformed line or a mismatched header."""
    column_types = {field.name: field.dataType for field in PROCESSED_BARS}
    df = csv_reader(spark, schema_of(**column_types | {"volume": TEXT})).csv(
        _resolve_input_path(spark, path)
    )
    text = col("volume")
    parse_error = raise_error(concat(lit("not a whole volume: "), text))
    volume = coalesce(
        when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), _parse_integer(text)), parse_error
    )
    return df.withColumn("volume", when(text.isNotNull(), volume))


def _resolve_input_path(spark: SparkSession, path: str) -> str:
    """Resolve a versioned staging or backup folder to its current batch; leave other paths as is."""
    return (
        get_current_batch_dir(spark, path)
        if VersionedFolder(spark, path).exists()
        else path
    )


def _parse_integer(text: Column) -> Column:
    return substring_index(text, ".", 1).try_cast("long")
