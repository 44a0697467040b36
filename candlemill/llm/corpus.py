"""Shared Spark utilities for corpus operators: text mapping, sampling and bucketed joins."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    StructType,
)

from candlemill.llm import arrays
from candlemill.schemas import LONG, schema_of
from candlemill.storage import unique_shared_path

BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
SPANS_TYPE = ArrayType(schema_of(start=LONG, end=LONG))

# Tasks process this many bytes of text at a time, so their arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

Columns = Mapping[str, np.ndarray | pa.Array | list]


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def select_text_bytes(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and binary ``text``, to avoid conflicts with other columns."""
    return documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices that fit in ``target_size``, excluding their last row."""
    starts = np.flatnonzero(
        arrays.changes(arrays.lengths_to_bounds(sizes)[:-1] // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text``, since Spark batches mainly by row count."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in slice_by_size(sizes, batch_bytes))
        # Workers are reused and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def build_record_batch(columns: Columns, schema: StructType) -> pa.RecordBatch:
    """Build a record batch from the columns named in ``schema``, cast to its types."""
    arrow_schema = to_arrow_schema(schema)
    return pa.record_batch(
        [_as_arrow(columns[f.name], f.type) for f in arrow_schema], schema=arrow_schema
    )


def _as_arrow(
    values: np.ndarray | pa.Array | list, arrow_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType,
    batch_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to small batches with binary ``text``. It may return any number of rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            build_record_batch(func(batch), schema)
            for batch in split_batches(batches, batch_bytes)
        )

    return df.mapInArrow(process_partition, schema)


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.BinaryArray], Columns],
    schema: StructType,
    batch_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the columns that ``func`` derives from its text alone."""

    def process_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], **func(batch["text"])}

    return map_batches(select_text_bytes(documents), process_batch, schema, batch_bytes)


def derive_text_column(
    func: Callable[[pa.BinaryArray], np.ndarray | pa.Array], return_type: DataType
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. No other column is serialized out of the JVM."""
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def from_text(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_as_arrow(func(batch["text"]), arrow_type) for batch in batches]
        )

    return from_text(text_bytes())


def stratified_sample(documents: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` documents, with an equal quota for each non-null label.

    ``labels`` has ``doc_id`` and ``label``. The result adds the binary ``text`` and ``draw``, the
    document's zero-based rank within its label, ordered by id hash. Ids are filtered map-side, so
    only about ``size`` ids and texts are shuffled. Duplicate ids count once.
    """
    labels = labels.select(col("doc_id").cast("long"), "label").dropna()
    label_counts = labels.groupBy("label").count().limit(size + 1).toArrow()
    if len(label_counts) > size:
        raise ValueError(
            f"a sample of {size} documents is too small to hold every label"
        )
    spark = documents.sparkSession
    quota = size // max(len(label_counts), 1)
    candidates = (
        labels.join(broadcast(spark.createDataFrame(label_counts)), "label")
        .withColumn("lot", pmod(xxhash64("doc_id"), lit(2**52)) / 2**52)
        .where(col("lot") * col("count") < 1.1 * quota + 50)
        .distinct()
        .toArrow()
        .sort_by([("label", "ascending"), ("lot", "ascending")])
    )
    label_ids = (
        candidates["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    ranks = np.arange(len(candidates)) - np.searchsorted(label_ids, label_ids)
    sampled_ids = (
        candidates.select(["doc_id", "label"])
        .append_column("draw", [ranks])
        .filter(ranks < quota)
    )
    sample_df = select_text_bytes(documents).join(
        broadcast(spark.createDataFrame(sampled_ids)), "doc_id"
    )
    return sample_df.groupBy(*sampled_ids.column_names).agg(F.max("text").alias("text"))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for stages that are expensive for their size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class BucketedCorpus:
    """A working copy of the texts, bucketed by id so that repeated joins shuffle it only once.

    Rows are deduplicated by id, keeping the lexicographically greatest text. Rows with a null id
    are kept separately in ``unnamed``.
    """

    texts: DataFrame
    unnamed: DataFrame
    buckets: int

    @classmethod
    def write(cls, documents: DataFrame) -> "BucketedCorpus":
        """Write the copy to a new shared directory, where it stays available to lazy DataFrames."""
        spark = documents.sparkSession
        texts = select_text_bytes(documents)
        table_name = f"corpus_{uuid.uuid4().hex}"
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_buckets = min(get_shuffle_partitions(documents), max_buckets)
        dedup_window = Window.partitionBy("doc_id").orderBy(desc("text"))
        (
            texts.where(col("doc_id").isNotNull())
            .repartition(num_buckets, "doc_id")
            .withColumn("version", row_number().over(dedup_window))
            .where("version = 1")
            .drop("version")
            .write.bucketBy(num_buckets, "doc_id")
            .saveAsTable(
                table_name,
                "parquet",
                path=unique_shared_path(spark, "corpus"),
                compression="zstd",
            )
        )
        bucketed_df = spark.table(table_name)
        # The plan already has the bucket spec. The table is external, so dropping it keeps the files.
        spark.sql(f"DROP TABLE {table_name}")
        return cls(bucketed_df, texts.where(col("doc_id").isNull()), num_buckets)

    def with_lists(
        self, df: DataFrame, output_col: str, how: str = "inner"
    ) -> DataFrame:
        """Join each document to its rows in ``df``, collected into an array of structs."""
        row_struct = struct(*(column for column in df.columns if column != "doc_id"))
        grouped = df.repartition(self.buckets, "doc_id").groupBy("doc_id")
        grouped = grouped.agg(collect_list(row_struct).alias(output_col))
        return self.texts.join(grouped.hint("merge"), "doc_id", how)

    def all_with_lists(self, df: DataFrame, output_col: str) -> DataFrame:
        """Like :meth:`with_lists`, but keep unmatched and null-id documents, with empty arrays."""
        joined_df = self.with_lists(df, output_col, "left")
        joined_df = joined_df.unionByName(self.unnamed, allowMissingColumns=True)
        return joined_df.withColumn(output_col, coalesce(output_col, array()))
