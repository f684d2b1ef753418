"""Per-task nearest neighbour search using a few Gaussian random projections (Sun et al., "SRS").

Vectors are mapped onto a unit sphere with one extra dimension, where a larger inner product means a smaller
distance. The Gaussian is 2-stable, so a squared distance after ``m`` projections is the true one times
a chi-square variable with ``m`` degrees of freedom. A point whose squared projected distance exceeds that
distribution's quantile times the k-th best squared distance is therefore unlikely to be in the top k.
"""

import math
from typing import NamedTuple

import numpy as np

from millrace.llm.kd_tree import KdTree, depth_for

# Matrix products round differently from the exact score; this tolerance far exceeds that error on the unit sphere.
_ROUNDING_TOLERANCE = 1e-9
_RESCORE_BATCH_SIZE = 16_384


class Matches(NamedTuple):
    """Parallel arrays of the query's index in its block, the matched row's id and their inner product."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


class Projection:
    """Unit-sphere mapping and random projection for vectors of size ``input_dim`` with norm at most ``max_norm``."""

    def __init__(
        self,
        input_dim: int,
        max_norm: float,
        n_projections: int,
        confidence: float,
        seed: int,
    ):
        self.width = input_dim
        self._max_norm = max_norm
        self._matrix = np.random.default_rng(seed).standard_normal(
            (input_dim + 1, n_projections)
        )
        self._quantile = chi_square_quantile(confidence, n_projections)

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self._max_norm
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coord]) @ self._matrix

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return (
            queries / np.linalg.norm(queries, axis=1, keepdims=True)
        ) @ self._matrix[:-1]

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score against any row."""
        return np.linalg.norm(queries, axis=1) * self._max_norm

    def reach(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return the squared projected search radius, beyond which no score above ``min_scores`` is expected."""
        return self._quantile * (
            2 - 2 * min_scores / self.best_scores(queries) + _ROUNDING_TOLERANCE
        )


class LeafIndex:
    """A kd-tree index over projected rows that finds the top ``k`` matches for a block of queries."""

    def __init__(
        self,
        projection: Projection,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        leaf_rows: int,
    ):
        retained_idx = _limit_duplicate_vectors(ids, vectors, k + 1)
        self._projection, self._k = projection, k
        self._ids = ids[retained_idx]
        self._vectors = vectors[retained_idx]
        points = projection.of_rows(self._vectors)
        self._tree = KdTree(points, depth_for(len(points), leaf_rows))
        leaf_ids = self._tree.leaf_of(points)
        self._rows = [
            np.flatnonzero(leaf_ids == leaf) for leaf in range(self._tree.leaves)
        ]
        self.verified = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray
    ) -> Matches:
        """Return each query's top matches that meet its minimum score, excluding the query's own id.

        Leaves are probed in order of projected distance, in rounds that double in size. Each round can raise
        a query's minimum score to its k-th best, and the search stops at the first leaf outside its radius.
        """
        sq_dists = self._tree.squared_gaps(self._projection.of_queries(queries))
        leaf_rounds = np.frexp(sq_dists.argsort(axis=1).argsort(axis=1))[1]
        tolerance = _ROUNDING_TOLERANCE * self._projection.best_scores(queries)
        min_scores = min_scores.copy()
        best = Matches(np.empty(0, np.intp), np.empty(0, np.int64), np.empty(0))
        for round_idx in range(self._tree.depth + 1):
            probe_mask = (leaf_rounds == round_idx) & (
                sq_dists <= self._projection.reach(queries, min_scores)[:, None]
            )
            if not probe_mask.any():
                break
            query_idx, row_idx = self._verify(
                queries, min_scores - tolerance, probe_mask
            )
            not_self = query_ids[query_idx] != self._ids[row_idx]
            candidates = self._rescored(queries, query_idx[not_self], row_idx[not_self])
            best, rank = _top_k(
                Matches(*map(np.concatenate, zip(best, candidates, strict=True))),
                self._k,
            )
            is_kth = rank == self._k - 1
            np.maximum.at(min_scores, best.query[is_kth], best.score[is_kth])
        return best

    def _verify(
        self, queries: np.ndarray, min_scores: np.ndarray, probe_mask: np.ndarray
    ) -> np.ndarray:
        """Return the (query, row) index pairs in the probed leaves whose original vectors meet the minimum score."""
        pairs = []
        for leaf in np.flatnonzero(probe_mask.any(axis=0)):
            query_idx = np.flatnonzero(probe_mask[:, leaf])
            row_idx = self._rows[leaf]
            i, j = np.nonzero(
                queries[query_idx] @ self._vectors[row_idx].T
                >= min_scores[query_idx, None]
            )
            pairs.append([query_idx[i], row_idx[j]])
            self.verified += len(query_idx) * len(row_idx)
        return np.concatenate(pairs, axis=1)

    def _rescored(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> Matches:
        """Recompute scores with a fixed summation order, so that identical vectors tie exactly across tasks."""
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _RESCORE_BATCH_SIZE):
            batch = slice(start, start + _RESCORE_BATCH_SIZE)
            scores[batch] = (
                queries[query_idx[batch]] * self._vectors[row_idx[batch]]
            ).sum(axis=1)
        return Matches(query_idx, self._ids[row_idx], scores)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile by bisection on the series expansion of the lower incomplete gamma function."""

    def cdf(value: float) -> float:
        shapes = (dof / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _top_k(matches: Matches, k: int) -> tuple[Matches, np.ndarray]:
    """Return the top ``k`` matches per query and their 0-based ranks."""
    order = np.lexsort((matches.vec_id, -matches.score, matches.query))
    rank = _position_in_group(matches.query[order])
    return Matches(*(column[order[rank < k]] for column in matches)), rank[rank < k]


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return row indices of the ``max_copies`` smallest ids per distinct vector. Larger ids always lose the tie."""
    as_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    group_ids = np.unique(as_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, group_ids))
    return order[_position_in_group(group_ids[order]) < max_copies]


def _position_in_group(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
