"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate than normal points."""

import numpy as np

_SCORING_BATCH_SIZE = 1024


def average_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points`` points."""
    return 2 * sum(1 / k for k in range(2, num_points + 1))


class IsolationForest:
    """An ensemble of isolation trees, each fitted on a random sample of ``tree_rows`` rows from ``points``.

    Trees are stored as complete binary trees in heap layout. Features must be on the same scale: split
    features are sampled in proportion to their range (Guha et al., 2016), so noise in a near-constant
    feature does not isolate points. A small ``height`` detects clusters of similar anomalies, while a
    large one detects individual outliers.
    """

    def __init__(
        self, points: np.ndarray, trees: int, tree_rows: int, height: int, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(points))
        self._height = height
        self._usual_depth = average_path_length(tree_rows) or 1.0
        num_nodes = 2 << self._height
        self._feature = np.zeros((trees, num_nodes), np.int64)
        self._split = np.full((trees, num_nodes), np.inf)
        self._depth = np.zeros((trees, num_nodes))
        for tree in range(trees):
            self._grow(
                tree, 1, points[rng.choice(len(points), tree_rows, replace=False)], rng
            )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]: about 0.5 or less for normal points, higher for those isolated earlier."""
        batches = np.split(
            points, range(_SCORING_BATCH_SIZE, len(points), _SCORING_BATCH_SIZE)
        )
        return 2 ** -(
            np.concatenate([self._mean_depths(batch) for batch in batches])
            / self._usual_depth
        )

    def _mean_depths(self, points: np.ndarray) -> np.ndarray:
        num_trees, num_nodes = self._split.shape
        tree_offsets = np.arange(num_trees) * num_nodes
        node = np.ones((len(points), num_trees), np.int64)
        for _ in range(self._height):
            values = np.take_along_axis(
                points, self._feature.take(tree_offsets + node), axis=1
            )
            node = 2 * node + (values >= self._split.take(tree_offsets + node))
        return self._depth.take(tree_offsets + node).mean(axis=1)

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        if depth == self._height or (points == points[:1]).all():
            # Split thresholds below a leaf are infinite, so traversal always ends at its leftmost descendant.
            self._depth[tree, node << (self._height - depth)] = (
                depth + average_path_length(len(points))
            )
            return
        ranges = np.ptp(points, axis=0)
        self._feature[tree, node] = feature = rng.choice(
            len(ranges), p=ranges / ranges.sum()
        )
        values = points[:, feature]
        self._split[tree, node] = threshold = rng.uniform(values.min(), values.max())
        self._grow(tree, 2 * node, points[values < threshold], rng)
        self._grow(tree, 2 * node + 1, points[values >= threshold], rng)
