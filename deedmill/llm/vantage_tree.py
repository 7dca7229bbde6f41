"""A vantage-point tree (Yianilos, 1993) for Hamming search over distinct 64-bit fingerprints.

Distances over all 64 bits concentrate around 32, so a single triangle-inequality bound rarely
prunes anything. Hamming distance is additive over bits, however, so each split measures it on bits
that no ancestor has used, and the lower bounds along a path can be summed. A search with radius r
then crosses at most r split boundaries on any path to a leaf, so its cost grows with the r-th power
of the depth rather than with the size of the tree.
"""

from collections.abc import Iterator
from math import ceil, log2
from typing import NamedTuple

import numpy as np

_BITS = 64
_ALL_BITS = np.uint64(2**_BITS - 1)

# Near-duplicates share most bits, which can skew a split. If either side would get less than this
# fraction of the points, the split falls back to all bits and its bound is not summed with others.
_MIN_SPLIT_FRACTION = 1 / 8


class _Split(NamedTuple):
    """A split whose inner side holds points within ``radius`` of ``vantage`` on mask ``bits``."""

    vantage: np.uint64
    bits: np.uint64
    radius: int = 0

    def excess(self, points: np.ndarray) -> np.ndarray:
        """Return each point's distance minus the radius, which is at most 0 for inner points."""
        return (
            np.bitwise_count((points ^ self.vantage) & self.bits).view(np.int8)
            - self.radius
        )

    def halving(self, points: np.ndarray) -> "_Split":
        """Return a copy of this split with the radius that partitions the points most evenly."""
        cumulative_counts = np.cumsum(np.bincount(self.excess(points) + self.radius))
        return self._replace(
            radius=int(np.abs(2 * cumulative_counts - len(points)).argmin())
        )


class VantageTree:
    """Bisects points by distance to a vantage point until each leaf has at most ``leaf_size``.

    To build a subtree under another tree's leaf, pass that leaf's ``used_bits``. Pass
    ``levels_below`` to the parent tree so it reserves bits for the subtree's levels.
    """

    def __init__(
        self,
        points: np.ndarray,
        leaf_size: int,
        used_bits: int = 0,
        levels_below: int = 0,
    ) -> None:
        self.leaves: list[np.ndarray] = []
        self.used_bits: list[int] = []
        # Node ID -> (split, inner child ID) or (None, leaf index). The outer child has the next ID.
        self._nodes: dict[int, tuple[_Split | None, int]] = {}
        rng = np.random.default_rng(0)
        stack = [(0, np.sort(points), used_bits)]
        next_node = 1
        while stack:
            node, members, bit_offset = stack.pop()
            if len(members) <= leaf_size:
                self._nodes[node] = None, len(self.leaves)
                self.leaves.append(members)
                self.used_bits.append(bit_offset)
                continue
            levels = ceil(log2(len(members) / leaf_size)) + levels_below
            # A radius can only split uniformly distributed points evenly if the bit width is odd.
            width = min((_BITS - bit_offset) // levels | 1, _BITS - bit_offset)
            vantage = members[rng.integers(len(members))]
            split = _Split(vantage, np.uint64((2**width - 1) << bit_offset)).halving(
                members
            )
            if (
                not _MIN_SPLIT_FRACTION
                <= np.mean(split.excess(members) <= 0)
                <= 1 - _MIN_SPLIT_FRACTION
            ):
                split = _Split(vantage, _ALL_BITS).halving(members)
            is_inside = split.excess(members) <= 0
            self._nodes[node] = split, next_node
            stack.append((next_node, members[is_inside], bit_offset + width))
            stack.append((next_node + 1, members[~is_inside], bit_offset + width))
            next_node += 2

    def reach(
        self, queries: np.ndarray, max_distance: int, bounds: np.ndarray | int = 0
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (leaf index, query indices, lower bounds) for each leaf that may contain a match.

        By the triangle inequality, a query's distance to a split boundary is a lower bound on its
        distance to any point on the other side. These gaps are summed over the bits used so far,
        starting from the parent tree's ``bounds``. If ``max_distance`` is 0, each query reaches one
        leaf.
        """
        stack = [(0, np.arange(len(queries)), np.full(len(queries), bounds, np.int8))]
        while stack:
            node, query_indices, node_bounds = stack.pop()
            if not len(query_indices):
                continue
            split, child_or_leaf = self._nodes[node]
            if split is None:
                yield child_or_leaf, query_indices, node_bounds
                continue
            excess = split.excess(queries[query_indices])
            is_additive = split.bits != _ALL_BITS
            for child, gaps in enumerate((excess, 1 - excess), child_or_leaf):
                child_bounds = (
                    node_bounds + np.maximum(gaps, 0) if is_additive else node_bounds
                )
                candidates = np.flatnonzero(
                    (child_bounds if is_additive else gaps) <= max_distance
                )
                stack.append(
                    (child, query_indices[candidates], child_bounds[candidates])
                )

    def matches(
        self, queries: np.ndarray, max_distance: int, bounds: np.ndarray | int = 0
    ) -> Iterator[np.ndarray]:
        """Yield each leaf's pairs within ``max_distance`` as a two-row array: [queries, points]."""
        for leaf, query_indices, _ in self.reach(queries, max_distance, bounds):
            points = self.leaves[leaf]
            leaf_queries = queries[query_indices]
            hits = np.flatnonzero(
                np.bitwise_count(points[:, None] ^ leaf_queries) <= max_distance
            )
            if len(hits):
                point_idx, leaf_query_idx = np.divmod(hits, len(leaf_queries))
                yield np.stack([leaf_queries[leaf_query_idx], points[point_idx]])
