"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity.

Signatures follow Li and Li, "C-MinHash" (2022): one permutation randomises the shingle positions,
and circular shifts of a second one produce the signature values.

Candidate pairs are never materialised as rows. Each task compares a block of a neighbourhood (see
:mod:`candlemill.llm.neighbourhoods`) by matrix multiplication and returns only a spanning forest.
Any two documents that share a bucket are either compared or end up in the same component.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, expr, least, lit
from pyspark.sql.types import ArrayType

from candlemill.frames import broadcast_if_small, checkpointed, materialize
from candlemill.llm import arrays, neighbourhoods, words
from candlemill.llm.corpus import Columns, map_texts, select_text_bytes
from candlemill.llm.neighbourhoods import BLOCK_LOAD
from candlemill.operators.components import component_roots, find_local_components
from candlemill.schemas import LONG, schema_of
from candlemill.storage import scratch_folder

# The size of both permutations. Slot collisions between shingles can only add candidates.
_SLOTS = 1 << 20
_SHINGLES_PER_CHUNK = 4096
_MATRIX_CELLS = 1 << 22

_SIGNATURES_SCHEMA = schema_of(
    doc_id=LONG, n_bytes=LONG, n_shingles=LONG, buckets=ArrayType(LONG)
)
_LINKS_SCHEMA = schema_of(node=LONG, root=LONG)
_CLASS_COLUMNS = ("doc_id", "n_shingles", "component_id")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``min_percent``. The number of bands, each of ``band_rows`` signature values, is
    chosen so that the false negative rate at the threshold is at most ``miss_rate``. Each task
    compares at most two blocks of about ``block_bytes`` of text.
    """

    min_percent: int = 80
    shingle_words: int = 5
    band_rows: int = 5
    miss_rate: float = 1e-6
    block_bytes: int = 3 << 20

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )


def near_duplicate_classes(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in a connected component of near duplicates, and that
    document is kept. Words are split on ASCII whitespace and only ASCII letters are lowercased. A
    text shorter than a shingle forms a single shingle, and a text with no words never matches.
    Rows that share an id are treated as one document, represented by the lexicographically
    greatest text. Rows with a null id never match and are always kept.
    """
    with scratch_folder(documents.sparkSession) as temp_dir:
        signatures_df = map_texts(
            documents, CirculantMinHasher(rule), _SIGNATURES_SCHEMA
        )
        signatures_df = materialize(signatures_df, f"{temp_dir}/signed")
        members_df = neighbourhoods.build_neighbourhoods(
            _explode_buckets(signatures_df, rule), temp_dir
        )
        candidates_df = broadcast_if_small(
            members_df.select(col("node").alias("doc_id")), members_df.count()
        )
        texts_df = materialize(
            select_text_bytes(documents).join(candidates_df, "doc_id", "left_semi"),
            f"{temp_dir}/texts",
        )

        roots_df = component_roots(
            _find_links(neighbourhoods.assign_leader_tiles(members_df), texts_df, rule)
        )
        multi_block_df = members_df.filter("blocks > 1")
        if not multi_block_df.isEmpty():
            labelled_df = materialize(
                neighbourhoods.with_class(multi_block_df, roots_df),
                f"{temp_dir}/classed",
            )
            new_links_df = _find_links(
                neighbourhoods.assign_cross_class_tiles(labelled_df), texts_df, rule
            )
            roots_df = component_roots(roots_df.union(new_links_df))

        nodes_df = signatures_df.select(col("doc_id").alias("node"), "n_shingles")
        classes_df = neighbourhoods.with_class(nodes_df, roots_df).toDF(*_CLASS_COLUMNS)
        return checkpointed(
            classes_df.withColumn("kept", expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_classes` marks as kept."""
    duplicates_df = (
        near_duplicate_classes(documents, rule).filter("NOT kept").select("doc_id")
    )
    duplicates_df = broadcast_if_small(duplicates_df, duplicates_df.count())
    return documents.join(
        duplicates_df, documents["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )


class CirculantMinHasher:
    """Hashes texts into LSH buckets. Each task lazily generates the same two permutations."""

    def __init__(self, rule: SimilarityConfig):
        self._rule = rule
        self._scatter = self._shifts = None

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute a signature. Value k is the minimum under the second permutation shifted by k."""
        if self._scatter is None:
            rng = np.random.RandomState(0)
            size = self._rule.bands * self._rule.band_rows
            self._scatter, second_perm = (
                rng.permutation(_SLOTS).astype(np.int32) for _ in range(2)
            )
            self._shifts = sliding_window_view(
                np.append(second_perm, second_perm[: size - 1]), size
            )
        slots = self._scatter[hashes % _SLOTS]
        chunk_starts = range(0, len(slots), _SHINGLES_PER_CHUNK)
        chunk_mins = [
            self._shifts[slots[i : i + _SHINGLES_PER_CHUNK]].min(axis=0)
            for i in chunk_starts
        ]
        return np.minimum.reduce(chunk_mins)

    def __call__(self, batch: pa.BinaryArray) -> Columns:
        rule = self._rule
        texts = words.ascii_lower(arrays.from_binary_array(batch))
        hashes, bounds = words.hash_shingles(
            texts, words.split_on_whitespace(texts), rule.shingle_words
        )
        has_words = np.diff(bounds) > 0
        set_sizes = np.zeros(len(batch), np.int64)
        signatures = np.zeros((len(batch), rule.bands, rule.band_rows), np.uint64)
        for row in np.flatnonzero(has_words):
            row_hashes = np.sort(hashes[bounds[row] : bounds[row + 1]])
            set_sizes[row] = 1 + np.count_nonzero(row_hashes[1:] != row_hashes[:-1])
            signatures[row].flat = self.signature(row_hashes)
        buckets = arrays.mix64(np.arange(1, rule.bands + 1, dtype=np.uint64))
        for band_row in range(rule.band_rows):
            buckets = arrays.mix64(buckets + signatures[has_words, :, band_row])
        offsets = arrays.lengths_to_bounds(has_words * rule.bands).astype(np.int32)
        return {
            "n_bytes": np.diff(texts.bounds),
            "n_shingles": set_sizes,
            "buckets": pa.ListArray.from_arrays(
                offsets, buckets.ravel().view(np.int64)
            ),
        }


def _explode_buckets(signatures_df: DataFrame, rule: SimilarityConfig) -> DataFrame:
    load = least(ceil(col("n_bytes") * BLOCK_LOAD / rule.block_bytes), lit(BLOCK_LOAD))
    return signatures_df.filter(col("doc_id").isNotNull()).select(
        col("doc_id").alias("node"),
        load.alias("load"),
        explode("buckets").alias("bucket"),
    )


def _find_links(
    assignments_df: DataFrame, texts_df: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, rule)

    doc_texts_df = texts_df.groupBy("doc_id").agg(F.max("text").alias("text"))
    tiles_df = assignments_df.withColumnRenamed("node", "doc_id").join(
        doc_texts_df.hint("merge"), "doc_id"
    )
    return tiles_df.groupBy("tile").applyInArrow(link_tile, _LINKS_SCHEMA)


def _link_tile(tile: pa.Table, rule: SimilarityConfig) -> pa.Table:
    """Compare the full shingle sets of a tile's documents and return a spanning forest."""
    texts = words.ascii_lower(arrays.from_binary_array(tile["text"].combine_chunks()))
    rows, shingles = words.build_shingle_sets(
        texts, words.split_on_whitespace(texts), rule.shingle_words
    )
    set_sizes = np.bincount(rows, minlength=len(tile))
    overlap = _count_intersections(rows, shingles, len(tile))
    # Equivalent to 100 * intersection >= min_percent * union.
    overlap *= 100 + rule.min_percent
    overlap -= rule.min_percent * set_sizes
    src, dst = np.nonzero(np.triu(overlap >= rule.min_percent * set_sizes[:, None], 1))
    doc_ids = tile["doc_id"].to_numpy()
    roots = doc_ids[find_local_components(len(doc_ids), src, dst)]
    return pa.table([doc_ids, roots], _LINKS_SCHEMA.names).filter(doc_ids != roots)


def _count_intersections(
    rows: np.ndarray, shingles: np.ndarray, num_docs: int
) -> np.ndarray:
    """Count the shingles that each two different rows share, a slab of shingles at a time."""
    is_shared = np.bincount(shingles) > 1
    columns = (np.cumsum(is_shared) - 1)[shingles]
    flat_indices = np.sort((columns * num_docs + rows)[is_shared[shingles]])
    total_cells = np.count_nonzero(is_shared) * num_docs
    chunk_cells = max(_MATRIX_CELLS // num_docs, 1) * num_docs
    counts = np.zeros((num_docs, num_docs), np.int64)
    for start in range(0, total_cells, chunk_cells):
        low, high = np.searchsorted(flat_indices, [start, start + chunk_cells])
        chunk = np.zeros(min(chunk_cells, total_cells - start), np.float32)
        chunk[flat_indices[low:high] - start] = 1
        chunk = chunk.reshape(-1, num_docs)
        np.add(counts, chunk.T @ chunk, out=counts, casting="unsafe")
    return counts
