"""A balanced kd-tree for low-dimensional points, with vectorized queries."""

import numpy as np


class KdTree:
    """Splits points ``depth`` times at the median of their widest axis. The leaf bounding boxes partition the space.

    Nodes are numbered from 1 as in a binary heap: node ``n`` has children ``2n`` and ``2n + 1``.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.leaves = 1 << depth
        self._axis = np.zeros(self.leaves, np.intp)
        self._cut = np.zeros(self.leaves)
        low = np.full((2 * self.leaves, points.shape[1]), -np.inf)
        high = -low
        node_points = {1: points}
        for node in range(1, self.leaves):
            subset = node_points.pop(node)
            axis = np.ptp(subset, axis=0).argmax() if len(subset) else 0
            split = (
                np.median(subset[:, axis])
                if len(subset)
                else np.clip(0, low[node, axis], high[node, axis])
            )
            self._axis[node], self._cut[node] = axis, split
            left, right = 2 * node, 2 * node + 1
            low[[left, right]], high[[left, right]] = low[node], high[node]
            high[left, axis] = low[right, axis] = split
            node_points[left], node_points[right] = (
                subset[subset[:, axis] <= split],
                subset[subset[:, axis] > split],
            )
        self._low, self._high = low[self.leaves :], high[self.leaves :]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int32)
        for _ in range(self.depth):
            node = 2 * node + (
                points[np.arange(len(points)), self._axis[node]] > self._cut[node]
            )
        return node - self.leaves

    def squared_gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the minimum squared distance from each point to each leaf's bounding box."""
        squared_distances = np.zeros((len(points), self.leaves))
        for coords, low, high in zip(points.T, self._low.T, self._high.T, strict=True):
            squared_distances += (
                coords[:, None] - np.clip(coords[:, None], low, high)
            ) ** 2
        return squared_distances


def depth_for(num_rows: int, rows_per_leaf: int) -> int:
    """Return the tree depth needed to split ``num_rows`` into leaves of at most ``rows_per_leaf`` rows."""
    return (max(num_rows - 1, 0) // rows_per_leaf).bit_length()
