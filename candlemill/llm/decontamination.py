"""Find benchmark items inside documents by size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it. Following Zhu
et al., "LSH Ensemble" (2016), items are therefore partitioned by shingle count, and document
signatures are computed over windows no longer than each partition's smallest item.

For each hash function, an item's minimum-hash shingle appears in the document with probability
equal to the containment. It is then also the minimum of its window at least half the time, wherever
the item's shingles occur in the document. This gives a number of matching signature coordinates
that a true match reaches with high probability. Candidates that reach it are verified against the
exact shingles of the whole document.

The corpus is never shuffled. Instead, the benchmark is broadcast in shards of bounded size, with
one pass over the corpus per shard.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    least,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from candlemill.frames import checkpointed
from candlemill.llm import arrays, words
from candlemill.llm.arrays import HashIndex, RaggedArray
from candlemill.llm.corpus import (
    BINARY,
    Columns,
    map_batches,
    text_bytes,
    derive_text_column,
)
from candlemill.schemas import DOUBLE, LONG, schema_of

_MAX_WINDOW = 64

_ITEMS_SCHEMA = schema_of(item_id=LONG, text=BINARY, window=LONG, signature=BINARY)
_MATCHES_TYPE = ArrayType(schema_of(containment=DOUBLE, item_id=LONG))


@dataclass(frozen=True)
class ContainmentConfig:
    """Match threshold and recall settings for the containment search.

    A document contains an item if it has at least ``min_percent`` of the item's distinct
    ``shingle_words``-word shingles. The false negative rate at the threshold is below ``miss_rate``.
    Items are broadcast in shards of about ``shard_bytes``.
    """

    min_percent: int = 80
    shingle_words: int = 5
    min_votes: int = 3
    miss_rate: float = 1e-6
    shard_bytes: int = 32 << 20

    @property
    def coordinates(self) -> int:
        """The minimum signature length at which a match gets ``min_votes`` within ``miss_rate``."""
        p_vote = self.min_percent / 200

        def compute_miss_rate(size: int) -> float:
            vote_counts = range(self.min_votes)
            return sum(
                math.comb(size, k) * p_vote**k * (1 - p_vote) ** (size - k)
                for k in vote_counts
            )

        sizes = itertools.count(self.min_votes)
        return next(size for size in sizes if compute_miss_rate(size) <= self.miss_rate)

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must lie between 1 and 100")


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``, as structs of ``containment`` and ``item_id``.

    ``benchmark`` has ``item_id`` and ``text``. Matches are sorted by descending containment. Words
    are lowercased alphanumeric runs, so punctuation changes cannot hide contamination. An item with
    no words matches nothing, and one shorter than a shingle matches only a document of exactly
    those words. Duplicate items count once. Each row is matched on its text alone, regardless of id.
    """
    df = documents.select(
        "doc_id", "text", array().cast(_MATCHES_TYPE).alias("matches")
    )
    for shard, matches_col in enumerate(_build_match_columns(benchmark, rule)):
        df = checkpointed(df) if shard else df
        df = df.withColumn("matches", concat("matches", matches_col))
    return df.select("doc_id", sort_array("matches", asc=False).alias("matches"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Keep only the rows for which :func:`find_benchmark_items` finds no matches."""
    for shard, matches_col in enumerate(_build_match_columns(benchmark, rule)):
        documents = (checkpointed(documents) if shard else documents).filter(
            F.size(matches_col) == 0
        )
    return documents


def _build_match_columns(
    benchmark: DataFrame, rule: ContainmentConfig
) -> Iterator[Column]:
    """Yield one column per benchmark shard, listing the shard's items found in a row's ``text``."""
    items = benchmark.select(
        col("item_id").cast("long"), text_bytes().alias("text")
    ).distinct()
    indexed_bytes = octet_length("text") + 16 * rule.coordinates
    total_bytes = (
        items.agg(F.sum(least(indexed_bytes, lit(rule.shard_bytes)))).first()[0] or 0
    )
    num_shards = math.ceil(total_bytes / rule.shard_bytes)
    for shard in range(num_shards):
        shard_df = items.filter(pmod(xxhash64("item_id", "text"), num_shards) == shard)
        signatures = map_batches(
            shard_df, partial(_compute_item_signatures, rule=rule), _ITEMS_SCHEMA
        ).toArrow()
        broadcast_shard = benchmark.sparkSession.sparkContext.broadcast(
            signatures.combine_chunks()
        )
        yield derive_text_column(_ShardSearcher(broadcast_shard, rule), _MATCHES_TYPE)


def _hash_shingles(texts: pa.BinaryArray, rule: ContainmentConfig) -> RaggedArray:
    hashes, bounds = words.hash_shingles(
        *words.tokenize_normalized(texts), rule.shingle_words
    )
    return RaggedArray(hashes.astype(np.uint32), bounds)


def _factors(rule: ContainmentConfig) -> np.ndarray:
    """Return a column vector of odd multipliers, each of which permutes the 32-bit hashes."""
    seeds = np.arange(1, rule.coordinates + 1, dtype=np.uint64)
    return (arrays.mix64(seeds).astype(np.uint32) | 1)[:, None]


def _compute_item_signatures(items: pa.RecordBatch, rule: ContainmentConfig) -> Columns:
    hashes, bounds = _hash_shingles(items["text"], rule)
    rows = np.flatnonzero(np.diff(bounds))
    factors = _factors(rule)
    shingle_sets = [np.unique(hashes[bounds[row] : bounds[row + 1]]) for row in rows]
    return {
        "item_id": items["item_id"].take(rows),
        "text": items["text"].take(rows),
        "window": [
            min(1 << (len(shingles).bit_length() - 1), _MAX_WINDOW)
            for shingles in shingle_sets
        ],
        "signature": [
            (factors * shingles).min(axis=1).tobytes() for shingles in shingle_sets
        ],
    }


class _SignaturePartition:
    """An index over the MinHash signatures of the items that share one window size."""

    def __init__(self, signatures: np.ndarray, items: np.ndarray):
        order = np.argsort(signatures[items], axis=None)
        self._index = HashIndex(signatures[items].ravel()[order])
        self._size = signatures.shape[1]
        self._cells = items[order // self._size] * self._size + order % self._size

    def agreements(self, minhashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and flat signature matrix index of each MinHash collision.

        ``minhashes`` has shape (coordinate, window).
        """
        probes, entries = self._index.matches(minhashes.ravel())
        (coordinates, windows), cells = (
            np.divmod(probes, minhashes.shape[1]),
            self._cells[entries],
        )
        same_coordinate = cells % self._size == coordinates
        return windows[same_coordinate], cells[same_coordinate]


class _ShardSearcher:
    """Searches document batches for one shard's items, building its index on the first call."""

    def __init__(self, broadcast_shard: Broadcast, rule: ContainmentConfig):
        self._shared = broadcast_shard
        self._rule = rule
        self._factors = _factors(rule)
        self._partitions = None

    def __call__(self, texts: pa.BinaryArray) -> pa.ListArray:
        items = self._shared.value
        if self._partitions is None:
            packed = arrays.from_binary_array(items["signature"].combine_chunks()).units
            signatures = packed.view(np.uint32).reshape(-1, len(self._factors))
            window_sizes = items["window"].to_numpy()
            self._partitions = {
                window_size: _SignaturePartition(
                    signatures, np.flatnonzero(window_sizes == window_size)
                )
                for window_size in np.unique(window_sizes).tolist()
            }
        rows, item_indices = self._candidates(_hash_shingles(texts, self._rule))
        overlaps, item_sizes = self._overlaps(texts, rows, items["text"], item_indices)
        is_match = 100 * overlaps >= self._rule.min_percent * item_sizes
        return arrays.build_struct_lists(
            np.searchsorted(rows[is_match], np.arange(len(texts) + 1)),
            containment=overlaps[is_match] / item_sizes[is_match],
            item_id=items["item_id"].take(item_indices[is_match]).combine_chunks(),
        )

    def _candidates(self, shingles: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return row and item indices that match in at least ``min_votes`` coordinates, in row order."""
        # Pad each document to a whole number of windows by repeating its last shingle.
        lengths = np.diff(shingles.bounds)
        padded_lengths = lengths + -lengths % _MAX_WINDOW
        positions = arrays.expand_ranges(shingles.bounds[:-1], padded_lengths)
        hashes = shingles.units[
            np.minimum(positions, np.repeat(shingles.bounds[1:] - 1, padded_lengths))
        ]
        votes = [np.empty(0, np.int64)]
        minhashes = None
        current_size = 0
        for window_size, partition in self._partitions.items():
            if minhashes is None:
                minhashes = self._factors * hashes[::window_size].copy()
                current_size = window_size
                for offset in range(1, window_size):
                    np.minimum(
                        minhashes,
                        self._factors * hashes[offset::window_size].copy(),
                        out=minhashes,
                    )
            while current_size < window_size:
                minhashes = np.minimum(minhashes[:, ::2], minhashes[:, 1::2])
                current_size = 2 * current_size
            windows, cells = partition.agreements(minhashes)
            votes.append(
                arrays.segment_ids_at(
                    arrays.lengths_to_bounds(padded_lengths), windows * window_size
                )
                << 32
                | cells
            )
        rows, cells = np.divmod(np.unique(np.concatenate(votes)), 1 << 32)
        pairs, vote_counts = np.unique(
            rows << 32 | cells // len(self._factors), return_counts=True
        )
        return np.divmod(pairs[vote_counts >= self._rule.min_votes], 1 << 32)

    def _overlaps(
        self,
        texts: pa.BinaryArray,
        rows: np.ndarray,
        items: pa.ChunkedArray,
        item_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shared shingle count and the item's total shingle count for each candidate."""
        if not len(rows):
            return rows, rows
        distinct_rows, rows = np.unique(rows, return_inverse=True)
        distinct_items, item_indices = np.unique(item_indices, return_inverse=True)
        combined_texts = pa.concat_arrays(
            [texts.take(distinct_rows), *items.take(distinct_items).chunks]
        )
        text_indices, shingles = words.build_shingle_sets(
            *words.tokenize_normalized(combined_texts), self._rule.shingle_words
        )
        item_starts = np.searchsorted(text_indices, item_indices + len(distinct_rows))
        item_sizes = (
            np.searchsorted(text_indices, item_indices + len(distinct_rows), "right")
            - item_starts
        )
        probe_keys = (
            np.repeat(rows, item_sizes) << 32
            | shingles[arrays.expand_ranges(item_starts, item_sizes)]
        )
        shingle_keys = text_indices << 32 | shingles
        is_present = (
            shingle_keys[np.searchsorted(shingle_keys, probe_keys)] == probe_keys
        )
        return (
            np.diff(
                arrays.lengths_to_bounds(is_present)[
                    arrays.lengths_to_bounds(item_sizes)
                ]
            ),
            item_sizes,
        )
