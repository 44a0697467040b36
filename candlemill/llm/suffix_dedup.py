"""Remove long duplicate byte substrings using suffix arrays over shards of the corpus.

The corpus is too large to index on one machine, so equal substrings are first routed to one shard:

1. Winnowing selects an anchor in every window. Equal windows select the same anchor, so a window
   whose anchor occurs only once is unique and does not need to be indexed.
2. Each repeated anchor gets a partition key, ``home``, hashed from a page of one document that
   contains it. Adjacent anchors usually share a key, so a copied passage is shuffled as one segment.
3. Each task builds a suffix array over the segments of a few partition keys. Adjacent suffixes whose
   common prefix spans a full window are duplicates.
4. A skewed partition key, such as that of a passage in a third of all documents, is split across
   shards. Each of them also emits one 128-bit fingerprint per distinct window, and fingerprints
   emitted by more than one shard are duplicates too.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from candlemill.frames import checkpointed, materialize
from candlemill.llm import arrays
from candlemill.llm.arrays import SpanHasher, RaggedArray
from candlemill.llm.corpus import (
    BINARY,
    BOOLEAN,
    INT,
    SPANS_TYPE,
    BucketedCorpus,
    Columns,
    map_batches,
    build_record_batch,
    split_batches,
)
from candlemill.llm.suffix_array import permuted_lcp, build_suffix_array
from candlemill.operators.keys import join_null_safe
from candlemill.schemas import LONG, schema_of
from candlemill.storage import scratch_folder

_PAGE_BYTES = 1 << 14
_WINNOWING_BYTES = 1 << 16
_NGRAM_SIZE = 8

_ANCHORS_SCHEMA = schema_of(
    doc_id=LONG, start=INT, windows=INT, key=LONG, recurs=BOOLEAN
)
_DUPLICATE_SPANS_SCHEMA = schema_of(doc_id=LONG, start=LONG, end=LONG)
# Each result row holds either a duplicate span or a shard's fingerprints for one bucket (``pile``).
_SEARCH_RESULTS_SCHEMA = schema_of(
    doc_id=LONG, start=LONG, end=LONG, pile=LONG, fingerprints=BINARY
)
_FINGERPRINT_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8"), ("start", "<i4")]
)
_CLEANED_SCHEMA = schema_of(
    doc_id=LONG, n_bytes=LONG, n_removed=LONG, kept=BINARY, removed=SPANS_TYPE
)


def remove_repeated_bytes(
    documents: DataFrame, window: int = 400, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every substring of ``window`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first, overlapping ones and those within a single
    document. Matching uses the original input and never crosses document boundaries. Each task
    indexes about ``shard_bytes`` at a time.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` spans and the ``kept``
    bytes for each document. ``kept`` is binary because a removal may split a character. Rows with
    the same id are treated as one document, using the maximum text. Rows with a null id are left
    intact and excluded from matching.
    """
    if window < _NGRAM_SIZE:
        raise ValueError(f"a window must have at least {_NGRAM_SIZE} bytes")
    corpus = BucketedCorpus.write(documents)
    with scratch_folder(documents.sparkSession) as folder:
        find_anchors = partial(_find_anchors, window=window)
        anchors = map_batches(
            corpus.texts, find_anchors, _ANCHORS_SCHEMA, _WINNOWING_BYTES
        )
        segments = _build_segments(
            materialize(anchors, f"{folder}/anchors"), window, shard_bytes // 4 + 1
        )
        shards = _build_shards(
            corpus, materialize(segments, f"{folder}/segments"), shard_bytes
        )
        search = partial(_search_shards, window=window, least_bytes=shard_bytes // 2)
        results = materialize(
            shards.mapInArrow(search, _SEARCH_RESULTS_SCHEMA), f"{folder}/findings"
        )

        def find_cross_shard_spans(bucket: pa.Table) -> pa.Table:
            return _find_duplicate_fingerprint_spans(
                bucket["fingerprints"].combine_chunks(), window
            )

        buckets = results.filter(isnotnull("pile")).groupBy("pile")
        local_spans = results.filter(isnull("pile")).select(
            *_DUPLICATE_SPANS_SCHEMA.names
        )
        duplicates = checkpointed(
            local_spans.union(
                buckets.applyInArrow(find_cross_shard_spans, _DUPLICATE_SPANS_SCHEMA)
            )
        )
    return map_batches(
        corpus.all_with_lists(duplicates, "repeats"), _remove_spans, _CLEANED_SCHEMA
    )


def _byte_ngrams(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte n-gram starting at each position, packed into a uint64."""
    padded = np.append(data, np.zeros(_NGRAM_SIZE, np.uint8))
    return np.ndarray(len(data), "<u8", padded, strides=1).copy()


def _find_anchors(batch: pa.RecordBatch, window: int) -> Columns:
    """Return a row per run of windows with one anchor key; ``recurs`` flags multi-anchor runs."""
    data, bounds = arrays.from_binary_array(batch["text"])
    hashes = arrays.mix64(_byte_ngrams(data))
    width = max(window // (3 * _NGRAM_SIZE), 1)
    positions, window_ranges = arrays.winnow(
        hashes, bounds, window, width * _NGRAM_SIZE
    )
    factors = arrays.mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    keys = hashes[positions[:, None] + _NGRAM_SIZE * np.arange(width)] @ factors
    rows = arrays.segment_ids(window_ranges.bounds)
    run_starts = np.flatnonzero(arrays.changes(rows, keys))
    return {
        "doc_id": batch["doc_id"].take(rows[run_starts]),
        "start": window_ranges.starts[run_starts] - bounds[rows[run_starts]],
        "windows": np.add.reduceat(
            window_ranges.ends - window_ranges.starts, run_starts
        ),
        "key": keys[run_starts].view(np.int64),
        "recurs": np.diff(run_starts, append=len(rows)) > 1,
    }


def _build_segments(anchors: DataFrame, window: int, max_windows: int) -> DataFrame:
    """Merge up to ``max_windows`` consecutive windows with the same ``home`` into a text segment."""
    page_hash = xxhash64("doc_id", floor(col("start") / _PAGE_BYTES))
    partition_keys = (
        anchors.groupBy("key")
        .agg(
            F.min(page_hash).alias("home"),
            F.sum(col("recurs").cast("int") + 1).alias("places"),
        )
        .filter("places > 1")
    )
    window_spec = Window.partitionBy("doc_id", "home").orderBy("start")
    # Gaps and islands: start minus the count of preceding windows is constant across adjacent runs.
    island = col("start") + col("windows") - F.sum("windows").over(window_spec)
    starts = sequence("first", col("end") - 1, lit(max_windows))
    size = least(col("end") - col("start"), lit(max_windows)) + window - 1
    return (
        join_null_safe(anchors, partition_keys, ["key"], "inner")
        .withColumn("island", island)
        .groupBy("doc_id", "home", "island")
        .agg(
            F.min("start").alias("first"),
            F.max(col("start") + col("windows")).alias("end"),
        )
        .withColumn("start", explode(starts))
        .select("doc_id", "home", "start", size.alias("size"))
    )


def _build_shards(
    corpus: BucketedCorpus, segments: DataFrame, shard_bytes: int
) -> DataFrame:
    """Extract segment ``text`` and sort by shard, salting each ``home`` into ``parts`` shards."""
    shard_counts = segments.groupBy("home").agg(
        ceil(F.sum("size") / shard_bytes).alias("parts")
    )
    with_segments = corpus.with_lists(
        join_null_safe(segments, shard_counts, ["home"], "inner"), "segments"
    )
    shard = xxhash64("home", pmod(xxhash64("doc_id", "start"), "parts"))
    segment = substring("text", col("start") + 1, col("size"))
    return (
        with_segments.select("doc_id", "text", inline("segments"))
        .select(
            shard.alias("shard"),
            "home",
            "parts",
            "doc_id",
            "start",
            segment.alias("text"),
        )
        .repartition(corpus.buckets, "shard")
        .sortWithinPartitions("shard")
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, least_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer whole shards and search them together to amortize the suffix array setup cost."""
    buffer, buffered_bytes = [], 0
    for batch in split_batches(batches, max(least_bytes // 4, 1)):
        if buffered_bytes >= least_bytes:
            shard_end = pc.equal(batch["shard"], buffer[-1]["shard"][-1]).true_count
            if shard_end < len(batch):
                yield from _search_segments(
                    pa.concat_batches([*buffer, batch[:shard_end]]), window
                )
                buffer = []
                buffered_bytes = 0
                batch = batch[shard_end:]
        buffer.append(batch)
        buffered_bytes += batch["text"].nbytes
    if buffer:
        yield from _search_segments(pa.concat_batches(buffer), window)


def _search_segments(segments: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    data, bounds = arrays.from_binary_array(segments["text"])
    suffix_array = build_suffix_array(data)
    # Suffixes that start with the same window are adjacent and get the same group id.
    group_ids = np.cumsum(
        permuted_lcp(data, suffix_array)[suffix_array] < window, dtype=np.int32
    )
    in_bounds = arrays.covered(len(data), bounds[:-1], bounds[1:] - window + 1)[
        suffix_array
    ]
    starts = suffix_array[in_bounds]
    is_first = arrays.changes(group_ids[in_bounds])
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[starts[~(is_first & np.roll(is_first, -1))]] = True

    duplicates = arrays.find_runs(is_duplicate, bounds)
    rows = arrays.segment_ids(duplicates.bounds)
    offsets = segments["start"].to_numpy() - bounds[:-1]
    yield _build_results_batch(
        doc_id=segments["doc_id"].take(rows),
        start=duplicates.starts + offsets[rows],
        end=duplicates.ends + offsets[rows] + window - 1,
    )

    shard_counts = segments["parts"].to_numpy()
    distinct_starts = starts[is_first]
    distinct_starts = np.sort(
        distinct_starts[np.repeat(shard_counts > 1, np.diff(bounds))[distinct_starts]]
    )
    if len(distinct_starts):
        rows = arrays.segment_ids_at(bounds, distinct_starts)
        hashes = arrays.mix64(_byte_ngrams(data))
        fingerprints = np.empty(len(distinct_starts), _FINGERPRINT_DTYPE)
        fingerprints["high"] = SpanHasher(hashes, seed=1)(
            distinct_starts, distinct_starts + window - _NGRAM_SIZE + 1
        )
        fingerprints["low"] = SpanHasher(data, seed=2)(
            distinct_starts, distinct_starts + window
        )
        fingerprints["doc_id"] = segments["doc_id"].to_numpy()[rows]
        fingerprints["start"] = distinct_starts + offsets[rows]
        salts = (fingerprints["high"] >> 1).astype(np.int64) % shard_counts[rows]
        yield _bucket_fingerprints(
            fingerprints, segments["home"].to_numpy()[rows] ^ salts
        )


def _bucket_fingerprints(
    fingerprints: np.ndarray, bucket_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack fingerprints into a row per bucket. A ``home`` has one bucket per shard to bound size."""
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(arrays.changes(bucket_ids[order]))
    packed = RaggedArray(
        fingerprints[order].view(np.uint8),
        np.append(bucket_starts, len(order)) * fingerprints.itemsize,
    )
    return _build_results_batch(
        pile=bucket_ids[order[bucket_starts]],
        fingerprints=arrays.to_binary_array(packed),
    )


def _build_results_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    nulls = pa.nulls(len(next(iter(columns.values()))))
    return build_record_batch(
        dict.fromkeys(_SEARCH_RESULTS_SCHEMA.names, nulls) | columns,
        _SEARCH_RESULTS_SCHEMA,
    )


def _find_duplicate_fingerprint_spans(packed: pa.BinaryArray, window: int) -> pa.Table:
    """Return the merged spans of windows whose fingerprint occurs more than once in a bucket."""
    fingerprints = arrays.from_binary_array(packed).units.view(_FINGERPRINT_DTYPE)
    fingerprints = fingerprints[np.lexsort((fingerprints["low"], fingerprints["high"]))]
    is_first = arrays.changes(fingerprints["high"], fingerprints["low"])
    duplicates = fingerprints[~(is_first & np.roll(is_first, -1))]
    duplicates = duplicates[np.lexsort((duplicates["start"], duplicates["doc_id"]))]
    doc_ids = duplicates["doc_id"]
    starts = duplicates["start"].astype(np.int64)
    is_span_start = arrays.changes(doc_ids) | (starts > np.roll(starts, 1) + window)
    ends = starts[np.roll(is_span_start, -1)] + window
    return pa.table(
        [doc_ids[is_span_start], starts[is_span_start], ends],
        _DUPLICATE_SPANS_SCHEMA.names,
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = arrays.from_binary_array(batch["text"])
    removed = arrays.find_runs(
        arrays.spans_to_mask(batch["repeats"], texts.bounds), texts.bounds
    )
    cleaned = arrays.remove_spans(texts, removed)
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(texts.bounds),
        "n_removed": np.diff(texts.bounds - cleaned.bounds),
        "kept": arrays.to_binary_array(cleaned),
        "removed": arrays.to_span_lists(removed, texts.bounds),
    }
