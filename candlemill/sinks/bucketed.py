"""A bucketed copy of the history, optimised for analytical queries rather than loading."""

from pyspark.sql import DataFrame

from candlemill.schemas import KEY


def save_bucketed_by_symbol(
    stored_bars: DataFrame, table: str, num_buckets: int | None = None
) -> DataFrame:
    """Save bars as a new catalog table that is bucketed by symbol, and return that table.

    Most analyses begin by shuffling the whole history by symbol. Bucketing does that shuffle once,
    at write time, instead of once per query. ``num_buckets`` defaults to the number of shuffle
    partitions, which also avoids the shuffle in queries that repartition explicitly.
    """
    spark = stored_bars.sparkSession
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Without the repartition, every task would write a file for every bucket.
    writer = (
        stored_bars.repartition(num_buckets, "symbol")
        .write.bucketBy(num_buckets, "symbol")
        .sortBy(*KEY)
    )
    writer.saveAsTable(table, "parquet")
    return spark.table(table)
