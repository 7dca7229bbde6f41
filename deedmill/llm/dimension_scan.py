"""Scan candidate vectors one block of dimensions at a time, with early pruning.

After a random rotation, the first m of d dimensions account for a Beta(m/2, (d - m)/2) fraction of
any squared distance. A partial distance thus gives a hypothesis test for whether a candidate is in
range (Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search with Reliable and
Efficient Distance Comparison Operations", 2023). Vectors are stored in column blocks, so pruned
dimensions are never read (Kuffo et al., "PDX: A Data Layout for Vector Similarity Search", 2025).
"""

import numpy as np

BLOCK_DIMENSIONS = 16

# Above this fraction of active pairs, a dense matrix product is cheaper than gathering the pairs.
_DENSE_SHARE = 0.1

# Allows for float32 rounding error so that ties are never pruned.
_TOLERANCE = 1e-4

_GRID_POINTS = 20_000


def to_column_blocks(rotated: np.ndarray) -> np.ndarray:
    """Convert row vectors to an array indexed by (block, dimension within block, vector)."""
    columns = np.ascontiguousarray(rotated.T, np.float32)
    return columns.reshape(-1, BLOCK_DIMENSIONS, len(rotated))


def compute_critical_ratios(dimensions: int, significance: float) -> np.ndarray:
    """Return each block's critical ratio of partial to full squared distance.

    The cumulative ratio after a block exceeds this value with probability ``significance``.
    """
    grid = (np.arange(_GRID_POINTS) + 0.5) / _GRID_POINTS
    ratios = []
    for m in range(BLOCK_DIMENSIONS, dimensions, BLOCK_DIMENSIONS):
        log_pdf = (m / 2 - 1) * np.log(grid) + ((dimensions - m) / 2 - 1) * np.log1p(
            -grid
        )
        tail = np.cumsum(np.exp(log_pdf - log_pdf.max())[::-1])
        ratios.append(1 - np.searchsorted(tail, significance * tail[-1]) / _GRID_POINTS)
    return np.array([*ratios, 1.0], np.float32)


def prune_candidate_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    max_dist: np.ndarray,
    ratios: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass every partial distance test.

    Both inputs are column blocks. ``max_dist`` holds a squared distance threshold for each pair.
    """
    max_dist = np.clip(max_dist, -1, 5).astype(np.float32)
    dist = np.zeros_like(max_dist)
    active = max_dist > -_TOLERANCE
    n_scanned = 0
    while (
        n_scanned < len(ratios)
        and np.count_nonzero(active) > _DENSE_SHARE * active.size
    ):
        left = queries[n_scanned]
        right = candidates[n_scanned]
        dist += (
            (left**2).sum(axis=0)[:, None] + (right**2).sum(axis=0) - 2 * left.T @ right
        )
        active &= dist <= ratios[n_scanned] * max_dist + _TOLERANCE
        n_scanned += 1

    query_idx, cand_idx = np.nonzero(active)
    dist, max_dist = dist[active], max_dist[active]
    for block in range(n_scanned, len(ratios)):
        diffs = queries[block].take(query_idx, axis=1) - candidates[block].take(
            cand_idx, axis=1
        )
        dist += (diffs**2).sum(axis=0)
        mask = dist <= ratios[block] * max_dist + _TOLERANCE
        query_idx = query_idx[mask]
        cand_idx = cand_idx[mask]
        dist = dist[mask]
        max_dist = max_dist[mask]
    return query_idx, cand_idx


class TopKHits:
    """Running top ``k`` scores for each query, with ties broken by the smaller id."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.zeros((n_queries, k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored candidates into the top k of the queries given by ``query_idx``."""
        k = self.scores.shape[1]
        affected = np.unique(query_idx)
        query_idx = np.concatenate([np.repeat(affected, k), query_idx])
        ids = np.concatenate([self.ids[affected].ravel(), ids])
        scores = np.concatenate([self.scores[affected].ravel(), scores])
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)
        ]
        self.ids[affected], self.scores[affected] = ids[top_k], scores[top_k]
