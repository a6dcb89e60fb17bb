"""A compressed radix (Patricia) trie of byte strings that can spill subtrees to stay within a memory budget."""

from __future__ import annotations

from collections.abc import Iterator

# A key, the minimum id seen for it, and its row count.
Entry = tuple[bytes, int | None, int]

_NODE_BYTES = 400


class _Node:
    """A trie node, terminal if ``copies`` is non-zero. ``size`` estimates the memory used by the keys in its subtree."""

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, _Node] = {}
        self.owner: int | None = None
        self.copies = 0
        self.size = 0
        self.spilled = False


class DedupTrie:
    """Tracks the minimum id and occurrence count of each distinct key."""

    def __init__(self) -> None:
        self._root = _Node(b"")

    @property
    def size(self) -> int:
        """An upper-bound estimate of memory usage, in bytes."""
        return self._root.size

    @staticmethod
    def size_of(num_keys: int, total_length: int) -> int:
        """Estimate the size of a trie holding ``num_keys`` distinct keys that total ``total_length`` bytes."""
        return total_length + num_keys * _NODE_BYTES

    def insert(self, key: bytes, row_id: int | None, count: int) -> bool:
        """Add ``count`` occurrences of ``key``. Return False without inserting if it belongs to a spilled subtree."""
        node, depth, path = self._root, 0, [self._root]
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
            elif child.spilled:
                return False
            elif not key.startswith(child.label, depth):
                child = node.children[key[depth]] = _split_node(
                    child, key[depth : depth + len(child.label)]
                )
            node, depth = child, depth + len(child.label)
            path.append(node)
        if not node.copies:
            added_bytes = self.size_of(1, len(key))
            for ancestor in path:
                ancestor.size += added_bytes
        if node.owner is None or (row_id is not None and row_id < node.owner):
            node.owner = row_id
        node.copies += count
        return True

    def entries(self) -> Iterator[Entry]:
        """Iterate over all entries currently in the trie."""
        return _iter_entries(self._root, b"")

    def spill(self) -> list[Entry]:
        """Evict a large subtree, return its entries and reject later inserts into it. The last key is never evicted."""
        path = [self._root]
        while path[-1].size > self.size / 2 and any(
            child.size for child in path[-1].children.values()
        ):
            path.append(max(path[-1].children.values(), key=lambda child: child.size))
        subtree = path.pop()
        if subtree.size == self.size:
            return []
        for ancestor in path:
            ancestor.size -= subtree.size
        tombstone = path[-1].children[subtree.label[0]] = _Node(subtree.label[:1])
        tombstone.spilled = True
        return list(
            _iter_entries(subtree, b"".join(ancestor.label for ancestor in path))
        )


def _split_node(node: _Node, other_label: bytes) -> _Node:
    """Split ``node`` after its common prefix with ``other_label`` and return the new parent.

    ``other_label`` must not be longer than the node's label.
    """
    diff_bits = int.from_bytes(node.label[: len(other_label)]) ^ int.from_bytes(
        other_label
    )
    prefix_length = len(other_label) - (diff_bits.bit_length() + 7) // 8
    parent = _Node(node.label[:prefix_length])
    node.label = node.label[prefix_length:]
    parent.children[node.label[0]] = node
    parent.size = node.size
    return parent


def _iter_entries(root: _Node, prefix: bytes) -> Iterator[Entry]:
    stack = [(root, prefix)]
    while stack:
        node, parent_key = stack.pop()
        key = parent_key + node.label
        if node.copies:
            yield key, node.owner, node.copies
        stack.extend((child, key) for child in node.children.values())
