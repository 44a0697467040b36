"""Skew-resistant candidate generation for nodes that share hash buckets.

A bucket's *leader* is its most representative node: the one with the largest total bucket size.
Buckets with the same leader form a *neighbourhood*, so nodes that share many buckets are usually
compared only once. Comparison runs in two passes:

1. Compare each member with its leader. This connects large duplicate groups in linear time.
2. Compare the *outliers*, which are still outside their neighbourhood's main class, with all other
   members. The neighbourhood is split into blocks, and each task processes a *tile* of two blocks.

All steps are joins and aggregations whose hot keys are partially aggregated or split by Spark.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from candlemill.frames import broadcast_if_small, materialize
from candlemill.operators.keys import join_null_safe

# Target total load per block. Each node's load is an integer from 1 to this value.
BLOCK_LOAD = 1024


def build_neighbourhoods(buckets_df: DataFrame, temp_dir: str) -> DataFrame:
    """Group rows of ``node``, ``load`` and ``bucket`` into neighbourhoods.

    Returns one row per member with ``leader``, ``node``, ``load`` and the number of ``blocks`` in
    its neighbourhood. Nodes that share no bucket are omitted. The result is materialised under
    ``temp_dir``.
    """
    sizes_df = materialize(
        buckets_df.groupBy("bucket").count().filter("count > 1"), f"{temp_dir}/sizes"
    )
    collisions_df = buckets_df.join(
        broadcast_if_small(sizes_df, sizes_df.count()), "bucket"
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    collisions_df = materialize(
        collisions_df.withColumn("company", total_bucket_size), f"{temp_dir}/shared"
    )
    leader = F.max(struct("company", "node"))["node"].alias("leader")
    members_df = join_null_safe(
        collisions_df, collisions_df.groupBy("bucket").agg(leader), ["bucket"], "inner"
    )
    members_df = members_df.groupBy("leader", "node").agg(F.max("load").alias("load"))
    block_counts_df = members_df.groupBy("leader").agg(
        ceil(F.sum("load") / BLOCK_LOAD).alias("blocks")
    )
    return materialize(
        join_null_safe(members_df, block_counts_df, ["leader"], "inner"),
        f"{temp_dir}/members",
    )


def with_class(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add a ``class`` column with each ``node``'s component root, defaulting to the node itself."""
    joined_df = df.join(roots_df, "node", "left")
    return joined_df.withColumn("class", coalesce("root", "node")).drop("root")


def assign_leader_tiles(members_df: DataFrame) -> DataFrame:
    """Assign each member to one block and the leader to all, returning ``node`` and ``tile``."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    hashed_block = array(pmod(xxhash64("node", "leader"), "blocks"))
    block = explode(
        when(col("node") == col("leader"), all_blocks).otherwise(hashed_block)
    )
    assignments_df = members_df.withColumn("block", block)
    return assignments_df.select("node", xxhash64("leader", "block").alias("tile"))


def assign_cross_class_tiles(labelled_df: DataFrame) -> DataFrame:
    """Assign tiles so that any two members of a neighbourhood in different classes share a tile.

    Returns ``node``, ``class`` and ``tile``.
    """
    class_loads_df = labelled_df.groupBy("leader", "class").agg(
        F.sum("load").alias("load")
    )
    main_class = F.max(struct("load", "class"))
    block_counts_df = class_loads_df.groupBy("leader").agg(
        main_class["class"].alias("main"),
        ceil(main_class["load"] / BLOCK_LOAD).alias("inner"),
        ceil((F.sum("load") - main_class["load"]) / BLOCK_LOAD).alias("outer"),
    )
    outlier_blocks = col("outer")
    main_blocks = col("inner")
    node_hash = xxhash64("node")
    is_outlier = col("class") != col("main")
    partner_blocks = when(is_outlier, outlier_blocks + main_blocks).otherwise(
        outlier_blocks
    )
    block = when(is_outlier, pmod(node_hash, outlier_blocks)).otherwise(
        outlier_blocks + pmod(node_hash, main_blocks)
    )
    tile = xxhash64("leader", least(block, "partner"), greatest(block, "partner"))
    return (
        join_null_safe(
            labelled_df, block_counts_df.filter(outlier_blocks > 0), ["leader"], "inner"
        )
        .withColumn("partner", explode(sequence(lit(0), partner_blocks - 1)))
        .filter(block != col("partner"))
        .select("node", "class", tile.alias("tile"))
    )
