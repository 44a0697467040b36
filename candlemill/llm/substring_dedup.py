"""Deduplicate passages across documents using seed-and-extend matching.

1. Winnowing selects an anchor (a word n-gram) in every window. Equal windows select the same one.
2. Documents are joined on their anchors. Each occurrence is paired with the anchor's earliest
   occurrence only, so the number of seeds is linear rather than quadratic in its frequency.
3. Each seed is extended in both directions, word by word, against a page of the earliest document.
   Extensions on one diagonal merge into maximal repeats, and those of a window or more are kept.
4. Two later documents may share a longer match than either has with the earliest. Unmatched windows
   around a seed therefore become anchors themselves, and steps 2 and 3 run again. The earliest
   occurrence of such a window is also unmatched, so this second pass finds all remaining repeats.

Hashes only generate candidates; every removal is verified by exact word comparison.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, inline, sort_array, struct
from pyspark.sql.types import ArrayType

from candlemill.frames import checkpointed, materialize
from candlemill.llm import arrays, words
from candlemill.llm.arrays import SpanHasher, Spans, RaggedArray
from candlemill.llm.corpus import (
    BINARY,
    INT,
    SPANS_TYPE,
    BucketedCorpus,
    Columns,
    map_batches,
)
from candlemill.operators.keys import join_null_safe
from candlemill.schemas import LONG, schema_of
from candlemill.storage import scratch_folder

_PAGE_WORDS = 256
_SEEDS_PER_CHUNK = 8192

_ANCHORS_SCHEMA = schema_of(doc_id=LONG, position=INT, key=LONG)
_PAGES_SCHEMA = schema_of(source_id=LONG, page=INT, excerpt=BINARY)
_REPEATS_TYPE = ArrayType(
    schema_of(start=INT, end=INT, source_id=LONG, source_start=INT)
)
_UNMATCHED_TYPE = ArrayType(schema_of(position=INT, key=LONG))
_EXTENDED_SCHEMA = schema_of(
    doc_id=LONG, repeats=_REPEATS_TYPE, unmatched=_UNMATCHED_TYPE
)
_CLEANED_SCHEMA = schema_of(
    doc_id=LONG,
    n_words=LONG,
    n_removed=LONG,
    text=BINARY,
    removed=SPANS_TYPE,
    repeats=_REPEATS_TYPE,
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, anchor: int = 16
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matching uses the original input, and
    repeats within one document are kept. ``anchor``, the seed length in words, affects only speed.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the remaining ``text`` with its whitespace
    preserved, the ``removed`` word spans, and the underlying ``repeats``, each with a
    ``source_id`` and ``source_start``. Rows that share an id are treated as one document, using
    the maximum text. Rows with a null id are left unchanged and are never used as a source.
    """
    if not 1 <= anchor <= window:
        raise ValueError("an anchor must have at least one word and fit into a window")
    corpus = BucketedCorpus.write(documents)
    with scratch_folder(documents.sparkSession) as scratch_dir:
        find_anchors = partial(_find_anchors, window=window, anchor=anchor)
        anchors = materialize(
            map_batches(corpus.texts, find_anchors, _ANCHORS_SCHEMA),
            f"{scratch_dir}/anchors",
        )
        first_pass = _seed_and_extend(
            corpus, anchors, window, anchor, f"{scratch_dir}/first"
        )
        unmatched = first_pass.select("doc_id", inline("unmatched"))
        second_pass = _seed_and_extend(
            corpus, unmatched, window, window, f"{scratch_dir}/second"
        )
        repeats = checkpointed(
            first_pass.union(second_pass).select("doc_id", inline("repeats"))
        )
    docs_with_repeats = corpus.all_with_lists(repeats, "repeats").withColumn(
        "repeats", sort_array("repeats")
    )
    return map_batches(docs_with_repeats, _remove_repeats, _CLEANED_SCHEMA).withColumn(
        "text", col("text").cast("string")
    )


def _seed_and_extend(
    corpus: BucketedCorpus,
    anchors: DataFrame,
    window: int,
    anchor: int,
    scratch_dir: str,
) -> DataFrame:
    """Return one row per seeded document with its ``repeats`` and ``unmatched`` windows."""
    location = struct("doc_id", "position")
    first_occurrences = (
        anchors.groupBy("key")
        .agg(F.min(location).alias("source"), F.max("doc_id").alias("last_id"))
        .filter(col("source.doc_id") < col("last_id"))
    )
    seed = struct("position", (col("source.position") % _PAGE_WORDS).alias("offset"))
    requests = (
        join_null_safe(anchors, first_occurrences, ["key"], "inner")
        .filter(location != col("source"))
        .repartition("doc_id")
        .groupBy(
            "doc_id",
            col("source.doc_id").alias("source_id"),
            floor(col("source.position") / _PAGE_WORDS).cast("int").alias("page"),
        )
        .agg(collect_list(seed).alias("seeds"))
    )
    requests = materialize(requests, f"{scratch_dir}/requests")
    page_keys = requests.select(col("source_id").alias("doc_id"), "page").distinct()
    extract_pages = partial(_extract_pages, window=window, anchor=anchor)
    pages = map_batches(
        corpus.with_lists(page_keys, "pages"), extract_pages, _PAGES_SCHEMA
    )
    docs_with_pages = corpus.with_lists(
        requests.join(pages.hint("merge"), ["source_id", "page"]), "pages"
    )
    extend_seeds = partial(_extend_seeds, window=window, anchor=anchor)
    return materialize(
        map_batches(docs_with_pages, extend_seeds, _EXTENDED_SCHEMA),
        f"{scratch_dir}/extended",
    )


def _winnow(
    texts: RaggedArray, tokens: Spans, window: int, anchor: int
) -> tuple[SpanHasher, np.ndarray, Spans]:
    """Return a word span hasher, the anchor positions and the windows that selected each anchor."""
    hasher = SpanHasher(words.hash_words(texts, tokens), seed=1)
    starts = np.arange(len(tokens.starts) - anchor + 1)
    return hasher, *arrays.winnow(
        hasher(starts, starts + anchor), tokens.bounds, window, anchor
    )


def _find_anchors(batch: pa.RecordBatch, window: int, anchor: int) -> Columns:
    texts = arrays.from_binary_array(batch["text"])
    tokens = words.split_on_whitespace(texts)
    hasher, positions, anchor_windows = _winnow(texts, tokens, window, anchor)
    rows = arrays.segment_ids(anchor_windows.bounds)
    return {
        "doc_id": batch["doc_id"].take(rows),
        "position": positions - tokens.bounds[rows],
        "key": hasher(positions, positions + anchor).view(np.int64),
    }


def _page_starts(pages: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Return each page's excerpt start, with enough left context for any window over its anchors."""
    return np.maximum(pages * _PAGE_WORDS - (window - anchor), 0)


def _extract_pages(batch: pa.RecordBatch, window: int, anchor: int) -> Columns:
    texts = arrays.from_binary_array(batch["text"])
    starts, ends, bounds = words.split_on_whitespace(texts)
    rows, pages = arrays.flatten_struct_lists(batch["pages"], "page")
    first_words = bounds[rows] + _page_starts(pages, window, anchor)
    last_words = (
        np.minimum(
            bounds[rows] + (pages + 1) * _PAGE_WORDS + window - 1, bounds[rows + 1]
        )
        - 1
    )
    excerpts = [
        texts.units[a:b].tobytes()
        for a, b in zip(starts[first_words], ends[last_words])
    ]
    return {"source_id": batch["doc_id"].take(rows), "page": pages, "excerpt": excerpts}


def _extend_seeds(batch: pa.RecordBatch, window: int, anchor: int) -> Columns:
    page_rows, source_ids, pages = arrays.flatten_struct_lists(
        batch["pages"], "source_id", "page"
    )
    requests = batch["pages"].flatten()
    seed_pages, positions, offsets = arrays.flatten_struct_lists(
        requests.field("seeds"), "position", "offset"
    )
    rows = page_rows[seed_pages]
    source_ids = source_ids[seed_pages]
    pages = pages[seed_pages]
    source_positions = pages * _PAGE_WORDS + offsets

    # Append the page excerpts after the documents so that both share the same word ids.
    texts = arrays.from_binary_array(
        pa.concat_arrays([batch["text"], requests.field("excerpt")])
    )
    tokens = words.split_on_whitespace(texts)
    excerpt_rows = len(batch) + seed_pages
    excerpt_positions = source_positions - _page_starts(pages, window, anchor)
    word_ids = RaggedArray(words.assign_word_ids(texts, tokens), tokens.bounds)
    left_lengths, right_lengths = _match_lengths(
        word_ids, (rows, positions), (excerpt_rows, excerpt_positions), window, anchor
    )

    is_repeat = (left_lengths + right_lengths >= window) & (
        source_ids < batch["doc_id"].to_numpy()[rows]
    )
    extensions = (
        rows,
        source_ids,
        source_positions - positions,
        positions - left_lengths,
        positions + right_lengths,
    )
    repeats = _merge_repeats(len(batch), *(column[is_repeat] for column in extensions))

    n_doc_words = tokens.bounds[len(batch)]
    n_doc_bytes = texts.bounds[len(batch)]
    bounds = tokens.bounds[: len(batch) + 1]
    doc_tokens = Spans(tokens.starts[:n_doc_words], tokens.ends[:n_doc_words], bounds)
    hasher, anchors, anchor_windows = _winnow(
        RaggedArray(texts.units[:n_doc_bytes], None), doc_tokens, window, anchor
    )
    anchor_indices = np.searchsorted(anchors, bounds[rows] + positions)
    repeat_rows, starts, ends = arrays.flatten_struct_lists(repeats, "start", "end")
    doc_offsets = bounds[repeat_rows]
    unmatched = np.flatnonzero(
        arrays.covered(
            n_doc_words,
            anchor_windows.starts[anchor_indices],
            anchor_windows.ends[anchor_indices],
        )
        & ~arrays.covered(
            n_doc_words, doc_offsets + starts, doc_offsets + ends - window + 1
        )
    )
    unmatched_windows = arrays.build_struct_lists(
        np.searchsorted(unmatched, bounds),
        position=unmatched - bounds[arrays.segment_ids_at(bounds, unmatched)],
        key=hasher(unmatched, unmatched + window).view(np.int64),
    )
    return {
        "doc_id": batch["doc_id"],
        "repeats": repeats,
        "unmatched": unmatched_windows,
    }


def _match_lengths(
    word_ids: RaggedArray,
    target: tuple[np.ndarray, np.ndarray],
    source: tuple[np.ndarray, np.ndarray],
    window: int,
    anchor: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Count matching words before and starting at each pair of locations, bounded by the window.

    ``target`` and ``source`` each hold text indices and word positions within those texts.
    """
    # Terminate each text with a unique sentinel that matches no word and no other sentinel.
    sentinels = -np.arange(1, len(word_ids.bounds), dtype=word_ids.units.dtype)
    lookback = window - anchor
    padded = np.pad(
        np.insert(word_ids.units, word_ids.bounds[1:], sentinels - 1),
        window,
        constant_values=-1,
    )
    contexts = sliding_window_view(padded[anchor:], lookback + window)
    target, source = (
        word_ids.bounds[rows] + rows + positions for rows, positions in (target, source)
    )
    left_lengths, right_lengths = np.empty((2, len(target)), np.int64)
    for chunk_start in range(0, len(target), _SEEDS_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + _SEEDS_PER_CHUNK)
        is_match = contexts[target[chunk]] == contexts[source[chunk]]
        left_lengths[chunk] = np.logical_and.accumulate(
            is_match[:, :lookback][:, ::-1], axis=1
        ).sum(axis=1)
        right_lengths[chunk] = np.logical_and.accumulate(
            is_match[:, lookback:], axis=1
        ).sum(axis=1)
    return left_lengths, right_lengths


def _merge_repeats(
    row_count: int,
    rows: np.ndarray,
    source_ids: np.ndarray,
    diagonals: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.ListArray:
    """Merge overlapping extensions that have the same row, source and diagonal."""
    order = np.lexsort((ends, starts, diagonals, source_ids, rows))
    rows, source_ids, diagonals, starts, ends = (
        column[order] for column in (rows, source_ids, diagonals, starts, ends)
    )
    is_group_start = arrays.changes(rows, source_ids, diagonals) | (
        starts > np.roll(ends, 1)
    )
    group_starts = np.flatnonzero(is_group_start)
    return arrays.build_struct_lists(
        np.searchsorted(rows[group_starts], np.arange(row_count + 1)),
        start=starts[group_starts],
        end=np.maximum.reduceat(ends, group_starts),
        source_id=source_ids[group_starts],
        source_start=(starts + diagonals)[group_starts],
    )


def _remove_repeats(batch: pa.RecordBatch) -> Columns:
    texts = arrays.from_binary_array(batch["text"])
    tokens = words.split_on_whitespace(texts)
    is_removed = arrays.spans_to_mask(batch["repeats"], tokens.bounds)
    removed = arrays.find_runs(is_removed, tokens.bounds)
    byte_spans = Spans(
        tokens.starts[removed.starts], tokens.ends[removed.ends - 1], removed.bounds
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": np.diff(tokens.bounds),
        "n_removed": np.diff(arrays.lengths_to_bounds(is_removed)[tokens.bounds]),
        "text": arrays.to_binary_array(arrays.remove_spans(texts, byte_spans)),
        "removed": arrays.to_span_lists(removed, tokens.bounds),
        "repeats": batch["repeats"],
    }
