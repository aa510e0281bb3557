"""A ternary search tree over integer sequences (Bentley and Sedgewick, 1997)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

ROOT = 0

# No link points to the root, so its index doubles as the null link.
_NO_NODE = ROOT


class TernaryTree:
    """A ternary search tree with one node per distinct prefix. ``ROOT`` is the empty prefix.

    Nodes that extend the same prefix form a binary search tree through their ``lower`` and
    ``higher`` links, and that prefix's ``equal`` link points to the root of this subtree.
    """

    def __init__(self) -> None:
        self._symbols = [0]
        self._lower = [_NO_NODE]
        self._equal = [_NO_NODE]
        self._higher = [_NO_NODE]

    def __len__(self) -> int:
        return len(self._symbols)

    def insert(self, sequence: Sequence[int]) -> list[int]:
        """Insert a sequence and return the nodes of all its prefixes, starting with the root."""
        symbols, path = self._symbols, [ROOT]
        for symbol in sequence:
            links, source = self._equal, path[-1]
            while (node := links[source]) != _NO_NODE and symbols[node] != symbol:
                links = self._lower if symbol < symbols[node] else self._higher
                source = node
            if node == _NO_NODE:
                node = links[source] = self._add(symbol)
            path.append(node)
        return path

    def walk(self) -> Iterator[tuple[int, int]]:
        """Yield each non-root node with the node of its parent prefix, visiting parents first."""
        stack = [(self._equal[ROOT], ROOT)]
        while stack:
            node, parent = stack.pop()
            if node != _NO_NODE:
                yield node, parent
                stack.append((self._higher[node], parent))
                stack.append((self._equal[node], node))
                stack.append((self._lower[node], parent))

    def _add(self, symbol: int) -> int:
        self._symbols.append(symbol)
        for links in (self._lower, self._equal, self._higher):
            links.append(_NO_NODE)
        return len(self._symbols) - 1


def balanced_insertion_order(count: int) -> Iterator[int]:
    """Yield the indices of a sorted list in an insertion order that keeps a search tree balanced."""
    spans = [(0, count)]
    while spans:
        start, end = spans.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            spans += [(middle + 1, end), (start, middle)]
