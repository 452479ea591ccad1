"""Bounds on Euclidean distances from cached distances to a few pivots (n-simplex projection).

The distances between the pivots fix a simplex.  A vector's distances to them fix the
apex above that base: its foot in the base and its height.  For two apexes, the distance
of the feet combined with the difference of the heights is never above the distance of
the vectors, and combined with the sum of the heights it is never below it.
"""

from __future__ import annotations

import numpy as np

# Rounding errors of the apexes stay far below this share of the squared distances they came from.
SLACK = 1e-7


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row of ``a`` to each row of ``b`` (integers)."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * (a @ b.T)


class Simplex:
    """The base that up to ``size`` of the ``candidates`` (rows of integers) span.

    Each next pivot is the candidate highest above the base so far, which keeps the base far from flat;
    candidates that hardly rise above it are left out.
    """

    def __init__(self, candidates: np.ndarray, size: int):
        self.pivots = candidates[:1]
        self.base = np.zeros((0, 0))
        while len(self.pivots) < size:
            apexes = self.apexes(candidates)
            height = apexes[:, -1]
            top = int(height.argmax())
            if height[top] ** 2 <= 1e-6 * max(1.0, float(squared_distances(candidates, self.pivots[:1]).max())):
                break
            grown = np.zeros((len(self.pivots), len(self.pivots)))
            grown[:-1, :-1] = self.base
            grown[-1] = apexes[top]
            self.base = grown
            self.pivots = np.concatenate([self.pivots, candidates[top: top + 1]])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of the vectors' apexes, a row each; the last is the height above the base."""
        far = squared_distances(vectors, self.pivots).astype(np.float64)
        between = (self.base ** 2).sum(axis=1)
        feet = np.linalg.solve(self.base, ((far[:, :1] + between - far[:, 1:]) / 2).T).T if len(self.base) else far[:, 1:]
        height = np.sqrt(np.maximum(far[:, 0] - (feet ** 2).sum(axis=1), 0))
        return np.concatenate([feet, height[:, None]], axis=1)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centres: np.ndarray, centre_apexes: np.ndarray,
            cells: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each vector (ties: the first) and the exact squared distance to it.

    A centre is compared in full only if its lower bound is not above the smallest upper bound of the vector.
    ``cells`` bounds the memory of a step.
    """
    found = np.zeros(len(vectors), dtype=np.int64), np.zeros(len(vectors), dtype=np.int64)
    size = (centre_apexes ** 2).sum(axis=1)
    block = max(1, cells // (len(centres) * max(vectors.shape[1], 1)))
    for at in range(0, len(vectors), block):
        rows = slice(at, at + block)
        feet = ((apexes[rows, None, :-1] - centre_apexes[None, :, :-1]) ** 2).sum(axis=2)
        height, other = apexes[rows, -1:], centre_apexes[None, :, -1]
        slack = SLACK * ((apexes[rows] ** 2).sum(axis=1)[:, None] + size)
        upper = (feet + (height + other) ** 2 + slack).min(axis=1, keepdims=True)
        row, centre = np.nonzero(feet + (height - other) ** 2 - slack <= upper)
        exact = ((vectors[rows][row] - centres[centre]) ** 2).sum(axis=1)
        order = np.lexsort((centre, exact, row))
        best = order[np.r_[True, row[order][1:] != row[order][:-1]]]
        found[0][rows], found[1][rows] = centre[best], exact[best]
    return found
