"""A compressed radix trie over byte strings that supports spilling completed subtrees."""

from collections.abc import Iterator
from dataclasses import dataclass, field


@dataclass(slots=True, eq=False)
class Node:
    """A trie node with its incoming edge label. ``smallest`` is set only on terminal nodes."""

    label: bytes
    children: dict[int, "Node"] = field(default_factory=dict)
    smallest: tuple | None = None


class PatriciaTrie:
    """Maps each distinct key to a terminal node that holds the smallest identifier seen with it."""

    def __init__(self):
        self._root = Node(b"")

    def insert(self, key: bytes, identifier: tuple) -> Node:
        """Insert a key using exact byte comparison and return its terminal node."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = Node(key[depth:])
            elif not key.startswith(child.label, depth):
                prefix_len = _common_prefix_length(
                    child.label, key[depth : depth + len(child.label)]
                )
                split_node = Node(
                    child.label[:prefix_len], {child.label[prefix_len]: child}
                )
                child.label = child.label[prefix_len:]
                child = node.children[key[depth]] = split_node
            node, depth = child, depth + len(child.label)
        if node.smallest is None or identifier < node.smallest:
            node.smallest = identifier
        return node

    def spill(self, active_prefix: bytes | None) -> Iterator[tuple[bytes, Node]]:
        """Evict all keys outside ``active_prefix``, yielding each key and its terminal node."""
        stack, self._root = [(b"", self._root)], Node(b"")
        while stack:
            path, node = stack.pop()
            if active_prefix is not None and path.startswith(active_prefix):
                node.label = path
                self._root = Node(b"", {path[0]: node}) if path else node
                continue
            if node.smallest is not None:
                yield path, node
            stack += [(path + child.label, child) for child in node.children.values()]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))
