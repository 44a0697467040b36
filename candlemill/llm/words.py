"""Tokenization and word shingling for batches of texts, producing hashes or exact ids."""

import numpy as np
import pyarrow as pa

from candlemill.llm import arrays
from candlemill.llm.arrays import SpanHasher, Spans, RaggedArray


def split_on_whitespace(texts: RaggedArray) -> Spans:
    """Split into byte spans on space, tab, line feed, vertical tab, form feed and carriage return."""
    units = texts.units
    return arrays.find_runs(
        (units != 0x20) & ((units < 0x09) | (units > 0x0D)), texts.bounds
    )


def ascii_lower(texts: RaggedArray) -> RaggedArray:
    """Lowercase only the ASCII letters A to Z."""
    is_upper = (texts.units >= ord("A")) & (texts.units <= ord("Z"))
    return RaggedArray(
        texts.units + is_upper * np.uint8(ord("a") - ord("A")), texts.bounds
    )


def normalize_chars(texts: pa.BinaryArray) -> RaggedArray:
    """Map alphanumeric characters to their lowercase code points and all others to zero."""
    units, bounds = arrays.to_code_points(arrays.decode_utf8(texts))
    lookup = np.zeros(int(units.max(initial=0xFF)) + 1, np.uint32)
    for code_point in [*range(0x100), *np.unique(units[units > 0xFF]).tolist()]:
        if chr(code_point).isalnum():
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return RaggedArray(lookup.take(units), bounds)


def tokenize_normalized(texts: pa.BinaryArray) -> tuple[RaggedArray, Spans]:
    """Return the texts after :func:`normalize_chars` and the spans of their alphanumeric tokens."""
    characters = normalize_chars(texts)
    return characters, arrays.find_runs(characters.units != 0, characters.bounds)


def hash_words(texts: RaggedArray, words: Spans) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across batches."""
    return SpanHasher(texts.units)(words.starts, words.ends)


def assign_word_ids(texts: RaggedArray, words: Spans) -> np.ndarray:
    """Dictionary-encode this batch's words, so two share an id if and only if they are equal."""
    byte_offsets = (
        np.append(0, np.column_stack([words.starts, words.ends])) * texts.units.itemsize
    )
    gaps_and_words = arrays.to_binary_array(
        RaggedArray(texts.units.view(np.uint8), byte_offsets)
    )
    word_values = gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))
    return word_values.dictionary_encode().indices.to_numpy()


def build_shingles(words: Spans, size: int) -> Spans:
    """Return shingles of ``size`` words as word ranges. A shorter non-empty text is one shingle."""
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    starts = arrays.expand_ranges(words.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, size), counts)
    return Spans(starts, ends, arrays.lengths_to_bounds(counts))


def hash_shingles(texts: RaggedArray, words: Spans, size: int) -> RaggedArray:
    """Return the 64-bit hashes of each text's shingles, in order."""
    starts, ends, bounds = build_shingles(words, size)
    return RaggedArray(
        SpanHasher(hash_words(texts, words), seed=1)(starts, ends), bounds
    )


def build_shingle_sets(
    texts: RaggedArray, words: Spans, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text as sorted pairs of text index and shingle id.

    Shingles are compared word by word, so two share an id if and only if they are equal.
    """
    word_ids = np.append(assign_word_ids(texts, words), np.int32(-1))
    starts, ends, bounds = build_shingles(words, size)
    shingle_word_ids = np.column_stack(
        [
            word_ids[np.where(starts + offset < ends, starts + offset, -1)]
            for offset in range(size)
        ]
    )
    shingles = pa.Array.from_buffers(
        pa.binary(4 * size), len(starts), [None, pa.py_buffer(shingle_word_ids)]
    )
    pairs = np.sort(
        arrays.segment_ids(bounds) << 32
        | shingles.dictionary_encode().indices.to_numpy()
    )
    pairs = pairs[arrays.changes(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF
