"""Vectorised isolation trees (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008).

Each tree is a complete binary tree stored in level order: node i has children 2i + 1 and 2i + 2. A node that
cannot be split has an infinite threshold, which sends every row left, so scoring uses the same array operations
for all rows. ``path_lengths`` holds, for each leaf, the number of actual splits above it plus the c(n)
adjustment for the n training rows that reached it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

Tree = tuple[np.ndarray, np.ndarray, np.ndarray]


def expected_depth(row_count: np.ndarray | int) -> np.ndarray:
    """Return the mean number of random splits needed to isolate one of ``row_count`` rows: c(n) in the paper."""
    n = np.maximum(row_count, 3)
    harmonic = np.log(n - 1) + np.euler_gamma
    return np.where(
        np.less(row_count, 3), np.equal(row_count, 2), 2 * harmonic - 2 * (n - 1) / n
    )


def grow(samples: np.ndarray, rngs: Sequence[np.random.Generator]) -> list[Tree]:
    """Build one tree per sample, as (split features, thresholds, path lengths). ``samples`` is trees x rows x features.

    Each tree has its own random generator, so the result does not depend on how trees are batched.
    """
    tree_count, sample_size, feature_count = samples.shape
    values = samples.reshape(-1, feature_count).T
    node_ids = np.repeat(np.arange(tree_count), sample_size)
    depths = np.zeros(tree_count)
    features, thresholds = [], []
    for level in range(math.ceil(math.log2(sample_size))):
        random_draws = np.hstack(
            [rng.random((feature_count + 1, 2**level)) for rng in rngs]
        )
        feature, threshold = _random_splits(values, node_ids, random_draws)
        goes_right = (
            values[feature[node_ids], np.arange(len(node_ids))] > threshold[node_ids]
        )
        node_ids = 2 * node_ids + goes_right
        depths = np.repeat(depths + np.isfinite(threshold), 2)
        features.append(feature.reshape(tree_count, -1))
        thresholds.append(threshold.reshape(tree_count, -1))
    path_lengths = depths + expected_depth(np.bincount(node_ids, minlength=len(depths)))
    return list(
        zip(
            np.hstack(features),
            np.hstack(thresholds),
            path_lengths.reshape(tree_count, -1),
        )
    )


def _random_splits(
    values: np.ndarray, node_ids: np.ndarray, random_draws: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Choose a non-constant feature and a uniform random threshold within its range for each node of a level.

    ``random_draws`` has one column per node: one draw per feature, followed by one for the threshold.
    """
    node_count = random_draws.shape[1]
    low = np.full((len(values), node_count), np.inf)
    high = -low
    for feature, column in enumerate(values):
        np.minimum.at(low[feature], node_ids, column)
        np.maximum.at(high[feature], node_ids, column)
    is_splittable = high > low
    feature = np.argmax(is_splittable + random_draws[:-1], axis=0)
    split_nodes = np.flatnonzero(is_splittable.any(axis=0))
    low = low[feature[split_nodes], split_nodes]
    high = high[feature[split_nodes], split_nodes]
    threshold = np.full(node_count, np.inf)
    threshold[split_nodes] = np.minimum(
        low + random_draws[-1, split_nodes] * (high - low), np.nextafter(high, low)
    )
    return feature, threshold


def score(rows: np.ndarray, forest: Sequence[Tree], sample_size: int) -> np.ndarray:
    """Return each row's anomaly score: near 1 if few splits isolate it, about 0.5 or less for an inlier."""
    values = np.ascontiguousarray(rows, dtype=np.float64).ravel()
    row_offsets = np.arange(len(rows)) * rows.shape[1]
    total_path_length = np.zeros(len(rows))
    for features, thresholds, path_lengths in forest:
        node_ids = np.zeros(len(rows), dtype=np.intp)
        for _ in range(len(thresholds).bit_length()):
            node_ids = (
                2 * node_ids
                + 1
                + (values[row_offsets + features[node_ids]] > thresholds[node_ids])
            )
        total_path_length += path_lengths[node_ids - len(thresholds)]
    return np.exp2(-total_path_length / len(forest) / expected_depth(sample_size))
