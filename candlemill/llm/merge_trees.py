"""Apply BPE merges using a segment tree over the ranks of a piece's adjacent token pairs.

Leaf ``i`` stores ``rank * size + i`` for the pair starting at token ``i``, and each internal node
stores the minimum of its children. The root therefore identifies the leftmost pair with the lowest
rank. Each merge updates three leaves, so a piece of n bytes takes O(n log n) time.

Pieces of similar length store their trees in one array and are merged with vectorised operations.
This is slow for a small number of long pieces, so those use a scalar path with identical results.
"""

import numpy as np
import pandas as pd

from candlemill.llm import arrays
from candlemill.llm.arrays import RaggedArray

_REMOVED = -1
_NO_MERGE = 1 << 62
_FEWEST_IN_LOCKSTEP, _LEAVES_AT_ONCE = 16, 1 << 16


class Merges:
    """BPE merge table: token pairs (``left << 32 | right``) and merged tokens, in rank order."""

    def __init__(self, pairs: np.ndarray, merged_tokens: np.ndarray):
        self._pairs = pd.Index(pairs)
        self._merged = merged_tokens
        self._ranks = dict(zip(pairs.tolist(), range(len(pairs))))

    def apply(self, pieces: RaggedArray) -> RaggedArray:
        """Merge the tokens of each piece until no adjacent pair is in the merge table."""
        tokens = pieces.units.astype(np.int64)
        starts = pieces.bounds
        lengths = np.diff(starts)
        depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for depth in np.unique(depths[depths > 0]).tolist():
            rows_at_depth = np.flatnonzero(depths == depth)
            batch_size = max(_LEAVES_AT_ONCE >> depth, 1)
            for rows in np.split(
                rows_at_depth, range(batch_size, len(rows_at_depth), batch_size)
            ):
                indices = arrays.expand_ranges(starts[rows], lengths[rows])
                is_token = np.arange(2 << depth) < lengths[rows, None]
                batch = np.full(is_token.shape, _REMOVED)
                batch[is_token] = tokens[indices]
                if len(rows) >= _FEWEST_IN_LOCKSTEP:
                    self._in_lockstep(batch, depth)
                else:
                    batch = np.array([self._alone(row) for row in batch.tolist()])
                tokens[indices] = batch[is_token]
        keep_mask = tokens != _REMOVED
        return RaggedArray(
            tokens[keep_mask], arrays.lengths_to_bounds(keep_mask)[starts]
        )

    def _in_lockstep(self, batch: np.ndarray, depth: int) -> None:
        """Merge all rows in place using vectorised operations.

        The second half of each row is padding, so tokens and trees share the same offsets.
        """
        size, tokens = 1 << depth, batch.reshape(-1)
        next_index = np.arange(1, len(tokens) + 1)
        prev_index = np.arange(-1, len(tokens) - 1)
        tree = np.full(batch.shape, _NO_MERGE)
        nodes = tree.reshape(-1)

        def set_leaves(indices: np.ndarray) -> None:
            ranks = self._pairs.get_indexer(
                tokens[indices] << 32 | tokens[next_index[indices]]
            )
            nodes[indices + size] = np.where(
                ranks < 0, _NO_MERGE, ranks << depth | indices % size
            )

        set_leaves(np.flatnonzero(tokens != _REMOVED))
        for width in (size >> level for level in range(1, depth + 1)):
            children = tree[:, 2 * width : 4 * width]
            tree[:, width : 2 * width] = np.minimum(children[:, ::2], children[:, 1::2])
        row_offsets = np.arange(0, len(tokens), 2 * size)
        while len(row_offsets := row_offsets[nodes[row_offsets + 1] != _NO_MERGE]):
            roots = nodes[row_offsets + 1]
            left = row_offsets + (roots & (size - 1))
            right = next_index[left]
            tokens[left], tokens[right] = self._merged[roots >> depth], _REMOVED
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            changed = np.stack([np.maximum(prev_index[left], row_offsets), left, right])
            set_leaves(changed[:2].ravel())
            nodes[right + size] = _NO_MERGE
            path = changed - row_offsets + size
            for _ in range(depth):
                child, path = row_offsets + path, path >> 1
                nodes[row_offsets + path] = np.minimum(nodes[child], nodes[child ^ 1])

    def _alone(self, tokens: list[int]) -> list[int]:
        size, ranks = len(tokens) // 2, self._ranks
        next_index = list(range(1, size + 2))
        prev_index = list(range(-1, size))

        def compute_leaf(index: int) -> int:
            rank = ranks.get(tokens[index] << 32 | tokens[next_index[index]])
            return _NO_MERGE if rank is None else rank * size + index

        tree = [_NO_MERGE] * size + list(map(compute_leaf, range(size)))
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != _NO_MERGE:
            rank, left = divmod(tree[1], size)
            right = next_index[left]
            tokens[left], tokens[right] = self._merged.item(rank), _REMOVED
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            for index in (max(prev_index[left], 0), left, right):
                node, value = size + index, compute_leaf(index)
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node >> 1, min(value, tree[node ^ 1])
        return tokens
