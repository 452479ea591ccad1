"""BK-trees over 64-bit fingerprints, many trees in one set of arrays.

In a BK-tree a node's children are keyed by their Hamming distance to it.  By the
triangle inequality, whatever lies within ``radius`` of a query at distance d from a
node is below its edges d - radius to d + radius; no other edge needs following.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

EDGES = 65


class Forest:
    """One tree for each run of equal values in ``trees`` (sorted), over ``prints`` (distinct within a tree)."""

    def __init__(self, trees: np.ndarray, prints: np.ndarray):
        self.prints = prints
        new = np.r_[True, trees[1:] != trees[:-1]]
        self.tree = np.cumsum(new) - 1
        self.roots = np.flatnonzero(new)
        self.sizes = np.diff(np.r_[self.roots, len(trees)])
        edge_of = np.full(len(prints), -1, dtype=np.int64)
        # Each round turns the first fingerprint of every group into a node and deals the rest out by distance to it.
        rows, group = np.arange(len(prints)), self.tree
        while len(rows):
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            node = np.repeat(rows[first], np.diff(np.r_[first, len(rows)]))
            rest = np.ones(len(rows), dtype=bool)
            rest[first] = False
            rows, node = rows[rest], node[rest]
            edge = node * EDGES + np.bitwise_count(prints[rows] ^ prints[node])
            order = np.argsort(edge, kind="stable")
            rows, group = rows[order], edge[order]
            edge_of[rows] = group
        self.children = np.argsort(edge_of, kind="stable")[len(self.roots):]
        self.edges = edge_of[self.children]

    def links(self, radius: int, visits: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions within ``radius``, in the same tree, each pair once.

        Fingerprints ask in blocks that can visit at most about ``visits`` nodes at a time.
        """
        reach = np.cumsum(self.sizes[self.tree])
        start = 0
        while start < len(self.prints):
            base = reach[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(reach, base + visits, side="right")))
            asking = np.arange(start, stop)
            at = self.roots[self.tree[asking]]
            while len(asking):
                distance = np.bitwise_count(self.prints[asking] ^ self.prints[at]).astype(np.int64)
                near = (distance <= radius) & (at < asking)
                if near.any():
                    yield asking[near], at[near]
                low = np.searchsorted(self.edges, at * EDGES + np.maximum(distance - radius, 0))
                count = np.searchsorted(self.edges, at * EDGES + np.minimum(distance + radius, EDGES - 1), side="right") - low
                asking = np.repeat(asking, count)
                at = self.children[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(asking))]
            start = stop


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (each points to the smallest member known) after the members ``a`` and ``b`` are linked pairwise."""
    while True:
        high, low = np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        apart = high != low
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (shorter := labels[labels]).tobytes() != labels.tobytes():
            labels = shorter
