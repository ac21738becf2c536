"""Brute-force reference implementations of the numeric methods, written directly from their definitions."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

import numpy as np

from sharetide.conventions import FEATURE_COLUMNS


def z_scores(points: np.ndarray) -> np.ndarray:
    points = np.asarray(points, dtype=float)
    std = points.std(axis=0)
    return np.where(
        std < 1e-9, 0, (points - points.mean(axis=0)) / np.maximum(std, 1e-9)
    )


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    cluster_masks = {label: labels == label for label in np.unique(labels)}
    scores = np.zeros(len(points))
    for i, (point, label) in enumerate(zip(points, labels, strict=True)):
        if cluster_masks[label].sum() > 1:
            distances = np.linalg.norm(points - point, axis=1)
            intra_distance = distances[cluster_masks[label]].sum() / (
                cluster_masks[label].sum() - 1
            )
            inter_distance = min(
                distances[mask].mean()
                for other, mask in cluster_masks.items()
                if other != label
            )
            scores[i] = (inter_distance - intra_distance) / (
                max(intra_distance, inter_distance) or 1
            )
    return scores


def segment_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def distances_to(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centroids, axis=2)


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def lloyd_kmeans(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    for _ in range(300):
        labels = distances_to(points, centroids).argmin(axis=1)
        new_centroids = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centroids)
            ]
        )
        converged, centroids = (
            (new_centroids - centroids) ** 2
        ).sum() <= 1e-4, new_centroids
        if converged:
            break
    return centroids


def best_kmeans_labels(points: np.ndarray, k: int) -> np.ndarray:
    """Return the labels with the lowest inertia across ten standard k-means++ initializations."""
    rng = np.random.default_rng(123)
    results = []
    for _ in range(10):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            weights = distances_to(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        results.append(
            distances_to(points, lloyd_kmeans(points, centroids)).argmin(axis=1)
        )
    return min(results, key=lambda labels: inertia(points, labels))


def adjusted_rand_index(labels_a: Sequence[int], labels_b: Sequence[int]) -> float:
    pairs = list(itertools.combinations(range(len(labels_a)), 2))
    pairs_a, pairs_b = (
        {(i, j) for i, j in pairs if labels[i] == labels[j]}
        for labels in (labels_a, labels_b)
    )
    expected_index = len(pairs_a) * len(pairs_b) / len(pairs)
    return (len(pairs_a & pairs_b) - expected_index) / (
        (len(pairs_a) + len(pairs_b)) / 2 - expected_index
    )


def expected_forest_prediction(
    trees: Sequence[Sequence[Mapping]],
    row: Mapping[str, float],
    known_features: frozenset[str],
) -> np.ndarray:
    def predict_node(nodes: Sequence[Mapping], node_index: int) -> np.ndarray:
        node = nodes[node_index]
        if node["feature"] is None:
            return np.array(node["counts"]) / sum(node["counts"])
        children = node["left_node"], node["right_node"]
        if node["feature"] in known_features:
            return predict_node(
                nodes, children[int(row[node["feature"]] > node["threshold"])]
            )
        return sum(
            predict_node(nodes, child) * sum(nodes[child]["counts"])
            for child in children
        ) / sum(node["counts"])

    return np.mean([predict_node(nodes, 0) for nodes in trees], axis=0)


def shapley_values(
    trees: Sequence[Sequence[Mapping]], row: Mapping[str, float]
) -> dict[str, np.ndarray]:
    """Return each feature's marginal contribution per segment, averaged over all feature permutations."""
    subsets = [
        frozenset(subset)
        for size in range(len(FEATURE_COLUMNS) + 1)
        for subset in itertools.combinations(FEATURE_COLUMNS, size)
    ]
    predictions = {
        subset: expected_forest_prediction(trees, row, subset) for subset in subsets
    }
    totals = dict.fromkeys(FEATURE_COLUMNS, 0)
    for order in itertools.permutations(FEATURE_COLUMNS):
        for i, feature in enumerate(order):
            totals[feature] += (
                predictions[frozenset(order[: i + 1])]
                - predictions[frozenset(order[:i])]
            )
    return {
        feature: total / math.factorial(len(FEATURE_COLUMNS))
        for feature, total in totals.items()
    }
