"""Run pairwise comparisons within each bucket without materializing a row per pair.

Large buckets are split into blocks, and each pair of blocks forms a *tile* that one task compares
using matrix multiplication. A task holds roughly two blocks at most, regardless of bucket size,
and emits only the comparison results.
"""

from collections.abc import Callable
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from candlemill.operators.keys import join_null_safe

T = TypeVar("T")


class Tile(NamedTuple):
    """A pair of blocks from one bucket. Diagonal tiles use the same block on both sides."""

    bucket: int
    left: pa.Table
    right: pa.Table

    def pairs(self, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return left and right row indices from a match matrix, without duplicates or self-pairs."""
        return np.nonzero(np.triu(matches, 1) if self.left is self.right else matches)

    def each_side(self, convert: Callable[[pa.Table], T]) -> tuple[T, T]:
        """Apply ``convert`` to both blocks, reusing the result if they are the same block."""
        left = convert(self.left)
        return left, left if self.left is self.right else convert(self.right)

    def members(self, left_indices: np.ndarray, right_indices: np.ndarray) -> pa.Table:
        """Return the distinct rows that appear in any of the given pairs."""
        if self.left is self.right:
            return self.left.take(np.union1d(left_indices, right_indices))
        tables = self.left.take(np.unique(left_indices)), self.right.take(
            np.unique(right_indices)
        )
        return pa.concat_tables(tables)


def assign_tiles(members: DataFrame, member_col: str, block_size: int) -> DataFrame:
    """Hash each bucket member to a block and replicate its row for every tile using that block."""
    block_counts = members.groupBy("bucket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    return (
        join_null_safe(members, block_counts, ["bucket"], "inner")
        .withColumn("block", pmod(xxhash64(member_col), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            member_col,
            "bucket",
            "block",
            least("block", "other").alias("low_block"),
            greatest("block", "other").alias("high_block"),
        )
    )


def compare_tiles(
    tiled_df: DataFrame, compare: Callable[[Tile], pa.Table], schema: StructType
) -> DataFrame:
    """Apply ``compare`` to each tile from :func:`assign_tiles`, including any joined columns."""

    def process_tile(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        bucket, low_block, high_block = key
        if low_block == high_block:
            return compare(Tile(bucket.as_py(), table, table))
        is_low = pc.equal(table["block"], low_block)
        return compare(
            Tile(bucket.as_py(), table.filter(is_low), table.filter(pc.invert(is_low)))
        )

    return tiled_df.groupBy("bucket", "low_block", "high_block").applyInArrow(
        process_tile, schema
    )
