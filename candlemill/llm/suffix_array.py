"""Suffix array and longest common prefix (LCP) construction for one shard within a task.

Uses SA-IS (Nong, Zhang and Chan, 2009) for the suffix array and the permuted LCP array
(Kärkkäinen, Manzini and Puglisi, 2009) for prefix lengths. Both are vectorized with NumPy.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from candlemill.llm import arrays

_PENDING = -1
_SHORT_BLOCK, _SINGLE_STEPS = 24, 256
_COMPARISON_CHUNK_SIZE = 1 << 22


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its lexicographic predecessor, in text order.

    If both suffixes are preceded by the same byte, the value is the previous position's minus one.
    Only the remaining (irreducible) values are computed by direct comparison.
    """
    size = len(data)
    positions = np.arange(len(data), dtype=np.int32)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_irreducible = arrays.changes(predecessors - positions) | (
        np.roll(data, 1) != data[predecessors - 1]
    )
    irreducible = positions[is_irreducible]
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing wider chunks as fewer pairs remain."""
    max_lengths = len(data) - np.maximum(left, right)
    padded = np.append(data, np.zeros(2 * len(data) + 16, data.dtype))
    lcp = np.zeros(len(left), np.int32)
    active_pairs = np.arange(len(left))
    width = 16
    while len(active_pairs):
        chunks = sliding_window_view(padded, width)
        offsets = lcp[active_pairs]
        is_mismatch = (
            chunks[left[active_pairs] + offsets]
            != chunks[right[active_pairs] + offsets]
        )
        first_mismatch = is_mismatch.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~is_mismatch[:, 0]
        lcp[active_pairs] = offsets + np.where(is_full_match, width, first_mismatch)
        active_pairs = active_pairs[
            is_full_match & (offsets + width < max_lengths[active_pairs])
        ]
        width = min(
            2 * width, max(_COMPARISON_CHUNK_SIZE // max(len(active_pairs), 1), 16)
        )
    return np.minimum(lcp, max_lengths)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Run SA-IS on non-negative integers terminated by a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    order = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions])]
    )
    names = _name_substrings(text, lms_positions, order[is_lms[order]])
    are_distinct = names.max() == len(names) - 1
    lms_order = np.argsort(names) if are_distinct else _sort_suffixes(names)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of one symbol has a single type."""
    starts = np.flatnonzero(arrays.changes(text))
    symbols = text[starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(starts, append=len(text))
    )


def _name_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, in text order."""
    scratch = np.empty(len(text), np.int32)
    scratch[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = scratch[sorted_lms]
    is_new = arrays.changes(lengths)
    candidates = np.flatnonzero(~is_new)
    positions = arrays.expand_ranges(sorted_lms[candidates], lengths[candidates])
    shifts = np.repeat(
        sorted_lms[candidates - 1] - sorted_lms[candidates], lengths[candidates]
    )
    is_mismatch = text.take(positions) != text.take(positions + shifts)
    is_new[candidates] = np.logical_or.reduceat(
        is_mismatch, arrays.lengths_to_bounds(lengths[candidates])[:-1]
    )
    scratch[sorted_lms] = np.cumsum(is_new) - 1
    return scratch[lms_positions]


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of the L-type and then the S-type suffixes from the sorted LMS suffixes."""
    size, counts = len(text), np.bincount(text)
    tails = np.cumsum(counts)
    l_type_counts = np.bincount(text[~is_s_type], minlength=len(counts))
    layout = np.column_stack([l_type_counts, counts - l_type_counts]).ravel()
    is_l_type_slot = np.repeat(np.tile([True, False], len(counts)), layout)

    # Suffix 0 has no preceding symbol, so it serves as a placeholder in slots the scan should skip.
    order = np.where(is_l_type_slot, np.int32(_PENDING), np.int32(0))
    symbols = text[sorted_lms]
    lms_ends = np.cumsum(np.bincount(symbols, minlength=len(counts)))
    order[(tails - lms_ends)[symbols] + np.arange(len(sorted_lms))] = sorted_lms
    prev_symbols = np.roll(text, 1)
    prev_is_s_type = np.roll(is_s_type, 1)
    prev_symbols[0] = -1
    _scan(order, np.where(prev_is_s_type, -1, prev_symbols), tails - counts)

    reversed_order = np.where(is_l_type_slot, order, _PENDING)[::-1].copy()
    reversed_order[-1] = size - 1
    _scan(reversed_order, np.where(prev_is_s_type, prev_symbols, -1), size - tails)
    return reversed_order[::-1]


def _scan(slots: np.ndarray, target_buckets: np.ndarray, heads: np.ndarray) -> None:
    """For each suffix i in ``slots``, insert suffix i - 1 at the head of ``target_buckets[i]``.

    All slots up to the next pending one are final, so they are processed as one block. For very
    short blocks, as in a long run of one symbol, a sequential scan is cheaper.
    """
    cursor, block_size = 0, _SINGLE_STEPS
    while cursor < len(slots):
        block = slots[cursor : cursor + block_size]
        min_index = block.argmin()
        if block[min_index] == _PENDING:
            block = block[:min_index]
        block_size = 2 * len(block) + block_size // 2 + _SINGLE_STEPS
        if len(block) < _SHORT_BLOCK:
            _scan_sequentially(*map(memoryview, (slots, target_buckets, heads)), cursor)
            cursor += _SINGLE_STEPS
            continue
        cursor += len(block)
        buckets = target_buckets.take(block)
        inducing_indices = (buckets >= 0).nonzero()[0]
        keys = (
            np.left_shift(buckets.take(inducing_indices), 32, dtype=np.int64)
            | inducing_indices
        )
        keys.sort()
        buckets, ranks = keys >> 32, np.arange(len(keys))
        group_starts = ranks.copy()
        group_starts[1:] *= buckets[1:] != buckets[:-1]
        positions = heads.take(buckets) + ranks - np.maximum.accumulate(group_starts)
        slots[positions] = block.take(keys & 0xFFFFFFFF) - 1
        heads[buckets] = positions + 1


def _scan_sequentially(
    slots: memoryview, target_buckets: memoryview, heads: memoryview, start: int
) -> None:
    for i in range(start, min(start + _SINGLE_STEPS, len(slots))):
        bucket = target_buckets[slots[i]]
        if bucket >= 0:
            slots[heads[bucket]] = slots[i] - 1
            heads[bucket] += 1
