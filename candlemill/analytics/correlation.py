"""Find correlated symbols with locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

Correlation is the cosine similarity of two standardised series, so random hyperplanes hash similar
series to the same bucket with a known probability (Charikar, 2002). Each series is assigned to one
bucket per hash table and sent in half precision to reduce shuffle size. Only candidate matches are
shuffled again in full precision, and each pair is emitted by the first table in which it collides.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, greatest, least

from candlemill.frames import checkpointed
from candlemill.operators.return_series import (
    MIN_RETURNS,
    build_return_series,
    iter_unit_vectors,
)
from candlemill.operators.tiles import Tile, compare_tiles, assign_tiles
from candlemill.schemas import DOUBLE, TEXT, schema_of

PAIRS_SCHEMA = schema_of(symbol_a=TEXT, symbol_b=TEXT, correlation=DOUBLE)

# Upper bound on the correlation error introduced by half precision.
_HALF_PRECISION_ERROR = 0.002
_SYMBOLS_PER_BUCKET = 256
_MIN_HASH_BITS = 3


@dataclass(frozen=True)
class Hashing:
    """LSH parameters: ``tables`` independent hash tables, each using ``bits`` hyperplanes."""

    bits: int
    tables: int

    @classmethod
    def choose(cls, num_symbols: int, threshold: float, recall: float) -> "Hashing":
        """Choose enough bits to keep buckets small, then enough tables to reach ``recall``."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        bits = max(
            _MIN_HASH_BITS,
            math.ceil(math.log2(max(num_symbols, 1) / _SYMBOLS_PER_BUCKET)),
        )
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(bits, math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)))

    def buckets(self, signs: np.ndarray) -> np.ndarray:
        """Map each row of sign bits to one bucket ID per table. Later tables have higher IDs."""
        codes = signs.reshape(-1, self.tables, self.bits) @ (1 << np.arange(self.bits))
        return codes + (np.arange(self.tables) << self.bits)


def find_correlated_pairs(
    stored: DataFrame,
    threshold: float = 0.8,
    recall: float = 0.99,
    min_returns: int = MIN_RETURNS,
    block_size: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Return the symbol pairs whose daily returns have a correlation of at least ``threshold``.

    Every reported correlation is exact. A pair at the threshold is found with probability
    ``recall``, and more strongly correlated pairs with higher probability.
    """
    series = build_return_series(stored, min_returns)
    hashing = Hashing.choose(series.breadth, threshold, recall)
    hashed = checkpointed(
        series.rows.mapInArrow(
            partial(_hash_series, days=series.days, hashing=hashing, seed=seed),
            "symbol string, exact binary, rough binary, buckets array<long>",
        )
    )
    symbol_buckets = hashed.select("symbol", explode("buckets").alias("bucket"))
    tiled = assign_tiles(symbol_buckets, "symbol", block_size)
    # Force sort-merge joins: Spark estimates 100 bytes per vector and would broadcast far too many.
    fp16_vectors = hashed.drop("exact").hint("merge")
    fp64_vectors = hashed.drop("rough").hint("merge")
    prefilter = partial(
        _filter_candidates,
        floor=threshold - _HALF_PRECISION_ERROR,
        columns=tiled.columns,
    )
    candidates = compare_tiles(
        tiled.join(fp16_vectors, "symbol"), prefilter, tiled.schema
    )
    verify = partial(_verify_pairs, floor=threshold)
    pairs = compare_tiles(candidates.join(fp64_vectors, "symbol"), verify, PAIRS_SCHEMA)
    pair_cols = "symbol_a", "symbol_b"
    return pairs.select(least(*pair_cols), greatest(*pair_cols), "correlation").toDF(
        *PAIRS_SCHEMA.names
    )


def _hash_series(
    batches: Iterator[pa.RecordBatch], days: np.ndarray, hashing: Hashing, seed: int
) -> Iterator[pa.RecordBatch]:
    planes = np.random.default_rng(seed).standard_normal(
        (len(days), hashing.tables * hashing.bits)
    )
    for symbols, vectors in iter_unit_vectors(batches, days):
        yield pa.record_batch(
            {
                "symbol": symbols,
                "exact": [row.tobytes() for row in vectors],
                "rough": [row.tobytes() for row in vectors.astype(np.float16)],
                "buckets": list(hashing.buckets(vectors @ planes > 0)),
            }
        )


def _filter_candidates(tile: Tile, floor: float, columns: list[str]) -> pa.Table:
    """Keep the tile's rows in any pair with an approximate correlation of at least ``floor``."""
    left, right = tile.each_side(
        lambda rows: _unpack_matrix(rows["rough"], np.float16).astype(np.float32)
    )
    left_idx, right_idx = _deduplicate_pairs(tile, left @ right.T >= floor)
    return tile.members(left_idx, right_idx).select(columns)


def _verify_pairs(tile: Tile, floor: float) -> pa.Table:
    left, right = tile.each_side(lambda rows: _unpack_matrix(rows["exact"], np.float64))
    correlations = np.minimum(left @ right.T, 1)
    left_idx, right_idx = _deduplicate_pairs(tile, correlations >= floor)
    symbols = tile.left["symbol"].take(left_idx), tile.right["symbol"].take(right_idx)
    return pa.table([*symbols, correlations[left_idx, right_idx]], PAIRS_SCHEMA.names)


def _deduplicate_pairs(
    tile: Tile, matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the tile's matching pairs that did not collide in an earlier table."""
    left_idx, right_idx = tile.pairs(matches)
    if len(left_idx):
        left, right = tile.each_side(lambda rows: np.stack(rows["buckets"].to_numpy()))
        for table in np.flatnonzero(left[0] < tile.bucket):
            no_collision = left[left_idx, table] != right[right_idx, table]
            left_idx = left_idx[no_collision]
            right_idx = right_idx[no_collision]
    return left_idx, right_idx


def _unpack_matrix(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy()), dtype).reshape(len(packed), -1)
