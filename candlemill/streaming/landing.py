"""Landing directory I/O and replay of archived data through streaming jobs."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from candlemill.storage import appearing_at_once, scratch_folder


def write_landing(df: DataFrame, landing_dir: str) -> None:
    """Write rows to a landing directory atomically, so a stream never sees a partial batch."""
    with appearing_at_once(df.sparkSession, landing_dir) as staging_dir:
        df.write.parquet(staging_dir)


def read_landing(
    spark: SparkSession, landing_dir: str, schema: StructType
) -> DataFrame:
    """Read a landing directory as a stream. Each micro-batch consumes all new writes in full."""
    return spark.readStream.schema(schema).parquet(
        landing_dir, recursiveFileLookup=True
    )


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from any checkpoint in ``checkpoint_dir``.

    The query polls for new files every ``interval``, such as ``"1 minute"``. Without an interval,
    it processes all available data and stops, which suits scheduled runs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def replay(
    archive_df: DataFrame,
    sequence_col: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 2,
) -> None:
    """Replay an archive through a streaming job in consecutive ranges of ``sequence_col``.

    The query stops after each batch and resumes from its checkpoint for the next, simulating
    scheduled runs. Rows with the same sequence number land in the same batch.
    """
    spark = archive_df.sparkSession
    sequence = col(sequence_col)
    min_seq, max_seq = archive_df.agg(F.min(sequence), F.max(sequence)).first()
    if min_seq is None:
        return
    bounds = {
        min_seq + (max_seq + 1 - min_seq) * i // num_batches
        for i in range(num_batches + 1)
    }
    with scratch_folder(spark) as temp_dir:
        landing_dir = f"{temp_dir}/landing"
        checkpoint_dir = f"{temp_dir}/progress"
        for low, high in pairwise(sorted(bounds)):
            write_landing(
                archive_df.filter(sequence.between(low, high - 1)), landing_dir
            )
            writer = build_writer(read_landing(spark, landing_dir, archive_df.schema))
            start(writer, checkpoint_dir).awaitTermination()
