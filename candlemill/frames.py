"""Helpers for caching, checkpointing and materializing DataFrames, and for creating small ones."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.session import overridden
from candlemill.storage import ensure_shared_root

_ADAPTIVE_CACHE_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# A table of this many narrow rows takes some tens of megabytes as a hash table.
BROADCAST_ROWS = 1_000_000


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is kept to recompute lost partitions."""
    # By default, Spark neither coalesces small partitions nor splits skewed ones in the
    # last stage of a cached plan.
    with overridden(rows.sparkSession, {_ADAPTIVE_CACHE_CONF: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    ensure_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet to a new shared directory and read it back.

    A checkpoint keeps the optimiser's size estimate; this gives downstream plans the actual size.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if it has few rows, to avoid shuffling a join's large side."""
    return broadcast(rows) if row_count <= BROADCAST_ROWS else rows


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few records, such as a report, without starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match a schema, filling missing columns with null."""
    dtypes = {field.name: field.dataType for field in rows.schema}
    casts = {
        field.name: (col(field.name) if field.name in dtypes else lit(None)).cast(
            field.dataType
        )
        for field in schema
        if dtypes.get(field.name) != field.dataType
    }
    return (rows.withColumns(casts) if casts else rows).select(*schema.names)
