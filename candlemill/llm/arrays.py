"""NumPy building blocks for working on a batch of texts at once, inside a task."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


class RaggedArray(NamedTuple):
    """Sequences laid end to end; sequence ``i`` is ``units[bounds[i]:bounds[i + 1]]``."""

    units: np.ndarray
    bounds: np.ndarray


class Spans(NamedTuple):
    """Half-open ranges of an array; those from ``bounds[i]`` to ``bounds[i + 1]`` are in text i."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def from_binary_array(texts: pa.BinaryArray) -> RaggedArray:
    """View binary values without nulls as one array of bytes."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_binary_array(texts: RaggedArray) -> pa.BinaryArray:
    """The inverse of :func:`bytes_of`."""
    buffers = [
        None,
        pa.py_buffer(texts.bounds.astype(np.int32)),
        pa.py_buffer(texts.units),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts.bounds) - 1, buffers)


def decode_utf8(texts: pa.BinaryArray) -> list[str]:
    """Decode UTF-8; invalid bytes become the replacement character."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def to_code_points(strings: Sequence[str]) -> RaggedArray:
    """Lay strings end to end as Unicode code points."""
    units = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return RaggedArray(units, lengths_to_bounds([len(string) for string in strings]))


def build_struct_lists(bounds: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Build one list of structs per text from flat columns."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), structs)


def flatten_struct_lists(lists: pa.ListArray, *fields: str) -> list[np.ndarray]:
    """Take lists of structs apart into each struct's row, followed by the named fields."""
    rows = segment_ids(lengths_to_bounds(lists.value_lengths().fill_null(0).to_numpy()))
    structs = lists.flatten()
    return [rows, *(structs.field(name).to_numpy().astype(np.int64) for name in fields)]


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several sequences starts when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """The number of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_ids_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The number of the sequence that each of some positions lies in."""
    return np.searchsorted(bounds, positions, "right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row, and each row that differs from the one before in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mark the positions below ``size`` that lie in any of some ranges, which may overlap."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    edges = np.maximum.accumulate(np.column_stack([starts, reach]).ravel())
    lengths = np.diff(edges, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def spans_to_mask(spans: pa.ListArray, bounds: np.ndarray) -> np.ndarray:
    """Mark what each text's list of ``start`` and ``end`` covers of that text."""
    rows, *edges = flatten_struct_lists(spans, "start", "end")
    first, last = bounds[rows], bounds[rows + 1]
    return covered(bounds[-1], *(np.clip(first + edge, first, last) for edge in edges))


def find_runs(mask: np.ndarray, bounds: np.ndarray) -> Spans:
    """The maximal runs of true values, cut where one text ends and the next begins."""
    joined = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=joined[1:-1])
    joined[bounds] = False
    starts = np.flatnonzero(mask & ~joined[:-1])
    return Spans(
        starts, np.flatnonzero(mask & ~joined[1:]) + 1, np.searchsorted(starts, bounds)
    )


def remove_spans(texts: RaggedArray, cuts: Spans) -> RaggedArray:
    """Cut disjoint spans out of texts."""
    kept = texts.units[~covered(len(texts.units), cuts.starts, cuts.ends)]
    return RaggedArray(
        kept, texts.bounds - lengths_to_bounds(cuts.ends - cuts.starts)[cuts.bounds]
    )


def to_span_lists(spans: Spans, text_bounds: np.ndarray) -> pa.ListArray:
    """List each text's spans as ``start`` and ``end``, counted from the start of that text."""
    origins = text_bounds[segment_ids(spans.bounds)]
    return build_struct_lists(
        spans.bounds, start=spans.starts - origins, end=spans.ends - origins
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, so that every bit depends on all others."""
    values = values ^ (values >> 30)
    values *= np.uint64(_FIRST_MIXER)
    values ^= values >> 27
    values *= np.uint64(_SECOND_MIXER)
    values ^= values >> 31
    return values


class SpanHasher:
    """Gives any range of an array a 64-bit polynomial hash in constant time."""

    def __init__(self, units: np.ndarray, seed: int = 0):
        base = _GOLDEN + 8 * seed
        terms = _powers(base, len(units))
        terms *= units
        self._sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._inverses = _powers(pow(base, -1, 2**64), len(units) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return mix64(sums + (ends - starts).astype(np.uint64) * np.uint64(_FIRST_MIXER))


def _powers(base: int, count: int, row: int = 1024) -> np.ndarray:
    """The first powers of a number modulo 2**64, as an outer product of two short tables."""
    low = np.full(min(row, count + 1), base, np.uint64)
    high = np.full(count // row + 1, pow(base, row, 2**64), np.uint64)
    low[0] = high[0] = 1
    return np.outer(np.cumprod(high), np.cumprod(low)).ravel()[:count]


class HashIndex:
    """Finds hashes in a sorted array. A table of flags turns most absent ones away at once."""

    def __init__(self, sorted_hashes: np.ndarray):
        self._hashes = sorted_hashes
        self._mask = (1 << min(len(sorted_hashes).bit_length() + 6, 25)) - 1
        self._flags = np.zeros(self._mask + 1, bool)
        self._flags[sorted_hashes & self._mask] = True

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of every probe and every indexed hash that are equal, as two arrays."""
        likely = np.flatnonzero(self._flags.take((probes & self._mask).astype(np.intp)))
        firsts = np.searchsorted(self._hashes, probes[likely])
        counts = np.searchsorted(self._hashes, probes[likely], "right") - firsts
        return np.repeat(likely, counts), expand_ranges(firsts, counts)


def winnow(
    hashes: np.ndarray, bounds: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, Spans]:
    """Choose an anchor in each window of each text, such that equal windows choose alike.

    ``hashes[i]`` may depend on the ``anchor`` units from ``i`` on. A window chooses the leftmost
    of its positions with the lowest hash (Schleimer et al., "Winnowing", 2003). Returns the chosen
    positions and, for each, the range of window starts that chose it.
    """
    lowest = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    width, choices = 1, window - anchor + 1
    while width < choices:
        step = min(width, choices - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width = width + step
    is_first = changes(lowest)
    is_first[bounds[bounds < len(lowest)]] = True
    starts = np.flatnonzero(is_first)
    text_ends = bounds[segment_ids_at(bounds, starts) + 1]
    ends = np.minimum(np.append(starts, len(lowest))[1:], text_ends - window + 1)
    starts, ends = starts[starts < ends], ends[starts < ends]
    positions = (lowest[starts] & 0xFFFFFFFF).astype(np.int64)
    return positions, Spans(starts, ends, np.searchsorted(starts, bounds))
