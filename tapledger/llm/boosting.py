"""Gradient-boosted trees (Friedman, 2001) with isotonic calibration, trained on a bounded sample.

Calibration requires one model per fold. Training these on an in-memory sample takes a second or
two, whereas a distributed learner would run a Spark job for every level of every tree.
"""

from dataclasses import dataclass

import numpy as np

NUM_TREES = 60
TREE_DEPTH = 3
LEARNING_RATE = 0.2
NUM_BINS = 32
L2 = 1.0
MIN_LEAF_ROWS = 3
MIN_GAIN = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row; the children of node n are 2n and 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        tree_ids = np.arange(len(self.leaves))
        node_ids = np.ones((len(rows), len(tree_ids)), np.intp)
        for _ in range(TREE_DEPTH):
            feature_values = np.take_along_axis(
                rows, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + (
                feature_values > self.thresholds[tree_ids, node_ids]
            )
        return self.base + self.leaves[tree_ids, node_ids - 2**TREE_DEPTH].sum(axis=1)


@dataclass(frozen=True)
class Classifier:
    """Boosted trees with a monotonic calibration curve that maps margins to probabilities."""

    trees: BoostedTrees
    margins: np.ndarray
    probabilities: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return np.interp(self.trees.margin(rows), self.margins, self.probabilities)


def _bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Pick ``NUM_BINS`` thresholds from midpoints between distinct values, padded with infinity."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    thresholds = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), NUM_BINS - 1)).astype(
            int
        )
    ]
    return np.pad(thresholds, (0, NUM_BINS - len(thresholds)), constant_values=np.inf)


def _best_splits(
    binned: np.ndarray, node_ids: np.ndarray, num_nodes: int, gradient, hessian
):
    """Return each node's best split feature and bin; the last bin if the gain is too small."""
    num_features = binned.shape[1]
    histogram_indices = (
        (node_ids[:, None] * num_features + np.arange(num_features)) * NUM_BINS + binned
    ).ravel()

    def left_right_sums(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        repeated_weights = None if weights is None else np.repeat(weights, num_features)
        histogram = np.bincount(
            histogram_indices, repeated_weights, num_nodes * num_features * NUM_BINS
        ).reshape(num_nodes, num_features, NUM_BINS)
        left = histogram.cumsum(axis=2)
        return left, left[:, :, -1:] - left

    (g_left, g_right), (h_left, h_right) = left_right_sums(gradient), left_right_sums(
        hessian
    )
    parent_score = (g_left + g_right) ** 2 / (h_left + h_right + L2)
    gain = g_left**2 / (h_left + L2) + g_right**2 / (h_right + L2) - parent_score
    gain = np.where(
        np.minimum(*left_right_sums(None)) >= MIN_LEAF_ROWS, gain, 0
    ).reshape(num_nodes, -1)
    split_feature, split_bin = np.divmod(gain.argmax(axis=1), NUM_BINS)
    return split_feature, np.where(
        gain.max(axis=1) >= MIN_GAIN, split_bin, NUM_BINS - 1
    )


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Fit histogram-based trees by Newton boosting of the logistic loss."""
    bin_edges = np.array([_bin_thresholds(column) for column in rows.T])
    binned = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    features = np.zeros((NUM_TREES, 2**TREE_DEPTH), np.intp)
    thresholds, leaves = np.zeros((2, NUM_TREES, 2**TREE_DEPTH))

    margin = np.full(len(rows), base_margin)
    for tree_id in range(NUM_TREES):
        predicted = 1 / (1 + np.exp(-margin))
        gradient = labels - predicted
        hessian = predicted * (1 - predicted)
        node_ids = np.zeros(len(rows), np.intp)
        for num_nodes in 2 ** np.arange(TREE_DEPTH):
            split_feature, split_bin = _best_splits(
                binned, node_ids, num_nodes, gradient, hessian
            )
            features[tree_id, num_nodes : 2 * num_nodes] = split_feature
            thresholds[tree_id, num_nodes : 2 * num_nodes] = bin_edges[
                split_feature, split_bin
            ]
            node_ids = 2 * node_ids + (
                binned[np.arange(len(rows)), split_feature[node_ids]]
                > split_bin[node_ids]
            )
        newton_step = np.bincount(node_ids, gradient, 2**TREE_DEPTH) / (
            np.bincount(node_ids, hessian, 2**TREE_DEPTH) + L2
        )
        leaves[tree_id] = LEARNING_RATE * newton_step
        margin += leaves[tree_id, node_ids]
    return BoostedTrees(features, thresholds, leaves, base_margin)


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression (pool adjacent violators); return each pool's mean score and label."""
    distinct, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [counts, np.bincount(inverse, labels), distinct * counts]
    ):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, positives, score_sums = np.array(pools).T
    return score_sums / sizes, positives / sizes


def fit_classifier(
    rows: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> Classifier:
    """Fit trees on all rows and calibrate them on out-of-fold margins."""
    margins = np.empty(len(rows))
    for fold in np.unique(folds):
        held_out = folds == fold
        margins[held_out] = fit_trees(rows[~held_out], labels[~held_out]).margin(
            rows[held_out]
        )
    return Classifier(fit_trees(rows, labels), *fit_isotonic(margins, labels))
