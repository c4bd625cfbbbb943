"""Maximum inner product search within one shard of vectors, based on Sun et al., "SRS" (2014).

An extra coordinate gives all vectors the same norm, so a larger inner product corresponds to a smaller distance.
Gaussian random projections map them to a low-dimensional space indexed by a kd-tree. The ratio of a vector's squared
projected distance to its true squared distance follows a chi-square distribution. Each query therefore scores its
projected neighbours exactly, nearest leaves first, and stops once the next is too far away to be a likely improvement.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from moodmill.llm.arrays import concat_ranges, run_offsets

NO_NEIGHBOUR = -1

_LEAF_SIZE = 128
_VALUES_PER_BATCH = 1 << 16
# Distances are relative to the largest vector norm. The tolerance prevents rounding errors from hiding a tie.
_TOLERANCE = 1e-9


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile (inverse CDF) at `probability`, using bisection on the incomplete gamma series."""

    def cdf(value: float) -> float:
        shape, half = degrees_of_freedom / 2, value / 2
        powers = (shape + n for n in range(int(half) * 2 + 100))
        return sum(
            math.exp(power * math.log(half) - half - math.lgamma(power + 1))
            for power in powers
        )

    if probability == 1:
        return math.inf
    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class KdTree:
    """A kd-tree with median splits on the widest axis. Stores only its leaves' `members` and bounding boxes."""

    members: list[np.ndarray]
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> "KdTree":
        leaves, stack = [], [np.arange(len(points))]
        while stack:
            node = stack.pop()
            if len(node) <= _LEAF_SIZE:
                leaves.append(node)
            else:
                axis_values = points[node, np.ptp(points[node], axis=0).argmax()]
                stack += np.split(
                    node[np.argpartition(axis_values, len(node) // 2)], [len(node) // 2]
                )
        return cls(
            leaves,
            *(
                np.array([bound_fn(points[leaf], axis=0) for leaf in leaves])
                for bound_fn in (np.min, np.max)
            )
        )

    def gaps(self, queries: np.ndarray) -> np.ndarray:
        """Return the squared distance from each query (rows) to each leaf's bounding box (columns)."""
        deltas = (
            queries - np.clip(queries, low, high)
            for low, high in zip(self.lows, self.highs)
        )
        return np.column_stack(
            [np.einsum("ij,ij->i", delta, delta) for delta in deltas]
        )


class ProjectedIndex:
    """A random projection index of non-zero `vectors`. `projections` has one row per vector dimension, plus one."""

    def __init__(self, vectors: np.ndarray, projections: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        self._vectors = vectors
        self._projections = projections
        self._longest = norms.max()
        augmented = np.column_stack(
            [vectors / self._longest, np.sqrt(1 - (norms / self._longest) ** 2)]
        )
        self._points = augmented @ projections
        self._tree = KdTree.of(self._points)

    def search(
        self, queries: np.ndarray, exclude_idx: np.ndarray, k: int, confidence: float
    ) -> "Nearest":
        """Return the top `k` vectors for each query, skipping the query's own vector as given by `exclude_idx`.

        Each true neighbour is found with probability `confidence`.
        """
        norms = np.linalg.norm(queries, axis=1)
        points = queries / norms[:, None] @ self._projections[:-1]
        quantile = chi_square_quantile(confidence, points.shape[1])
        nearest = Nearest.empty(len(queries), k)

        def get_threshold(indices: np.ndarray) -> np.ndarray:
            """Return the squared projected distance beyond which the chi-square test stops each query's search."""
            return quantile * (
                2
                + _TOLERANCE
                - 2 * nearest.scores[indices, -1] / (norms[indices] * self._longest)
            )

        leaf_distances = self._tree.gaps(points)
        leaf_order = np.argsort(leaf_distances, axis=1)
        active_idx = np.arange(len(queries))
        num_visited = 0
        while num_visited < leaf_order.shape[1]:
            active_idx = active_idx[
                leaf_distances[active_idx, leaf_order[active_idx, num_visited]]
                <= get_threshold(active_idx)
            ]
            # Each iteration probes twice as many leaves per query. Queries that probe the same leaf are batched.
            leaves = leaf_order[active_idx, num_visited : 2 * num_visited + 1]
            order = np.argsort(leaves, axis=None, kind="stable")
            queries_by_leaf = active_idx[order // leaves.shape[1]]
            leaves = leaves.ravel()[order]
            for start, stop in pairwise(run_offsets(leaves).tolist()):
                group = queries_by_leaf[start:stop]
                members = self._tree.members[leaves[start]]
                is_candidate = (
                    _squared_distances(points[group], self._points[members])
                    <= get_threshold(group)[:, None]
                )
                query_idx, member_idx = np.nonzero(
                    is_candidate & (members != exclude_idx[group, None])
                )
                nearest.offer(
                    group[query_idx],
                    members[member_idx],
                    self._verify(queries, group[query_idx], members[member_idx]),
                )
            num_visited = 2 * num_visited + 1
        return nearest

    def _verify(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        """Compute inner products of original vector pairs. Equal vectors get bit-identical scores at any position."""
        scores = np.empty(len(query_idx))
        batch_size = max(1, _VALUES_PER_BATCH // queries.shape[1])
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            np.einsum(
                "ij,ij->i",
                queries.take(query_idx[batch], 0),
                self._vectors.take(vector_idx[batch], 0),
                out=scores[batch],
            )
        return scores


@dataclass(frozen=True)
class Nearest:
    """The running top-k `members` and `scores` per query, with ties broken by the smaller index.

    `verified` counts the candidates scored for each query.
    """

    members: np.ndarray
    scores: np.ndarray
    verified: np.ndarray

    @classmethod
    def empty(cls, num_queries: int, k: int) -> "Nearest":
        return cls(
            np.full((num_queries, k), NO_NEIGHBOUR),
            np.full((num_queries, k), -np.inf),
            np.zeros(num_queries, np.int64),
        )

    def offer(
        self, query_idx: np.ndarray, vector_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        np.add.at(self.verified, query_idx, 1)
        candidates = np.flatnonzero(scores >= self.scores[query_idx, -1])
        updated_idx, candidate_counts = np.unique(
            query_idx[candidates], return_counts=True
        )
        k = self.members.shape[1]
        query_idx = np.concatenate([updated_idx.repeat(k), query_idx[candidates]])
        vector_idx = np.concatenate(
            [self.members[updated_idx].ravel(), vector_idx[candidates]]
        )
        scores = np.concatenate([self.scores[updated_idx].ravel(), scores[candidates]])
        starts = np.cumsum(candidate_counts + k) - candidate_counts - k
        top_k = np.lexsort([vector_idx, -scores, query_idx])[
            concat_ranges(starts, np.full(len(updated_idx), k))
        ].reshape(-1, k)
        self.members[updated_idx], self.scores[updated_idx] = (
            vector_idx[top_k],
            scores[top_k],
        )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
