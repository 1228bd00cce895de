"""An isolation forest (Liu, Ting and Zhou, ICDM 2008) over a column of feature arrays.

Random splits isolate an outlier in few steps, so a short mean path length indicates an anomaly. Each tree
is deliberately fitted on a small subsample.

Low-quality documents form large clusters whose members would mask each other, so the trees should be
trained on inliers. A point outside a node's range then terminates at that node with the probability that
the split would have isolated it, had the point been in the training sample.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.llm.batches import to_matrix, apply_arrow_udf

# Lower bound on the width of a node's feature range. Without it, a single digit would isolate a text
# from others that happen to contain none. Feature values lie between 0 and 1.
_MIN_FEATURE_RANGE = 0.1


@dataclass(frozen=True)
class _Tree:
    """An isolation tree stored as a complete binary tree, where node ``i`` has children ``2i`` and ``2i + 1``.

    Padding nodes below a leaf have infinite ranges and thresholds and add no path length, so all points
    reach the last level. There, ``remainders`` holds the expected remaining path length of the leaf's points.
    """

    features: np.ndarray
    lows: np.ndarray
    thresholds: np.ndarray
    highs: np.ndarray
    remainders: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, rng: np.random.Generator) -> "_Tree":
        n_internal = 2 ** (max(len(points), 2) - 1).bit_length()
        bounds = (np.full(n_internal, bound) for bound in (-np.inf, np.inf, np.inf))
        tree = cls(np.zeros(n_internal, np.int16), *bounds, np.zeros(n_internal))
        stack = [(1, 0, points)]
        while stack:
            node, depth, node_points = stack.pop()
            if node >= n_internal or len(node_points) < 2:
                tree.remainders[node * (n_internal >> depth) - n_internal] = (
                    _average_path_length(len(node_points))
                )
                continue
            tree.features[node] = rng.integers(points.shape[1])
            values = node_points[:, tree.features[node]]
            tree.lows[node], tree.highs[node] = values.min(), values.max()
            tree.thresholds[node] = rng.uniform(tree.lows[node], tree.highs[node])
            right_mask = values > tree.thresholds[node]
            stack += [
                (2 * node, depth + 1, node_points[~right_mask]),
                (2 * node + 1, depth + 1, node_points[right_mask]),
            ]
        return tree

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return the expected number of splits needed to isolate each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.intp)
        lengths = np.zeros(len(points))
        survival_prob = np.ones(len(points))
        for _ in range(len(self.features).bit_length() - 1):
            values = points[rows, self.features[nodes]]
            low = self.lows[nodes]
            high = self.highs[nodes]
            lengths += survival_prob * np.isfinite(low)
            distance_to_range = np.abs(values - np.clip(values, low, high))
            survival_prob *= 1 - distance_to_range / (
                distance_to_range + np.maximum(high - low, _MIN_FEATURE_RANGE)
            )
            nodes = 2 * nodes + (values > self.thresholds[nodes])
        return lengths + survival_prob * self.remainders[nodes - len(self.features)]


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of isolation trees over ``n_features`` features, each fitted on ``sample_size`` points."""

    trees: tuple[_Tree, ...]
    n_features: int
    sample_size: int

    @classmethod
    def fit(
        cls, points: DataFrame, n_features: int, n_trees: int, sample_size: int
    ) -> "IsolationForest":
        """Fit the forest on a uniform sample of at most ``n_trees * sample_size`` distinct ``points``.

        Deduplicating the points prevents a large group of copies from being learned as normal.
        """
        points = points.toDF("point")
        max_samples = n_trees * sample_size
        sample_key = F.pmod(F.xxhash64("point"), F.lit(2**52)) / 2**52
        n_distinct = points.agg(F.approx_count_distinct(sample_key)).first()[0]
        # Pre-filter the rows, or every task would send a full-size sample to the driver.
        candidates = points.where(
            sample_key * n_distinct < 1.2 * max_samples
        ).distinct()
        sampled_rows = candidates.orderBy(sample_key).limit(max_samples).collect()
        sample = np.reshape([row.point for row in sampled_rows], (-1, n_features))
        return cls.grow(sample, n_trees, sample_size)

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int, sample_size: int
    ) -> "IsolationForest":
        """Fit each tree on its own random subsample of the rows of ``points``."""
        rng = np.random.default_rng(0)
        subsample_size = min(sample_size, len(points))
        subsamples = (
            points[rng.choice(len(points), subsample_size, replace=False)]
            for _ in range(n_trees)
        )
        return cls(
            tuple(_Tree.grow(subsample, rng) for subsample in subsamples),
            points.shape[1],
            subsample_size,
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score of at most 1 for each row. A typical point scores about 0.5."""
        mean_length = sum(tree.path_lengths(points) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_length / _average_path_length(max(self.sample_size, 2)))

    def anomaly(self, point: Column) -> Column:
        """Return the anomaly score of each feature array in a column."""
        return apply_arrow_udf(
            lambda points: pa.array(self.scores(to_matrix(points, self.n_features))),
            "double",
            point,
        )


def _average_path_length(n_points: int) -> float:
    """Return the average number of splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / k for k in range(2, n_points + 1))
