"""Compare single-task and distributed k-means and silhouette scores with brute-force references."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from sharetide import actor_features, current_run
from sharetide.conventions import FEATURE_COLUMNS
from sharetide.operators.segments import assign_segments, kmeans_refine
from sharetide.plans import models
from sharetide.queries import clustering as queries
from sharetide.queries.inputs import (
    read_analyst_labels,
    load_actor_features,
    load_labelled_features,
)
from sharetide.sources.tables import read_panel
from tests import brute_force
from tests.compare import assert_same_rows
from tests.panels import make_features_df

COLUMNS = list(FEATURE_COLUMNS)
KEY = ["market_id", "actor"]


def make_blobs(sizes: list[int], spread: float, seed: int = 1) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.vstack(
        [
            rng.normal(size=4) * 3 + spread * rng.standard_t(5, size=(size, 4))
            for size in sizes
        ]
    )


def check_labelling(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Assert size-ordered segment IDs and at least 99% nearest-centroid assignment; return z-scores and labels."""
    pdf = pdf.sort_values(KEY)
    points = brute_force.z_scores(pdf[COLUMNS])
    labels = pdf["segment"].to_numpy()
    sort_keys = [
        (-(labels == segment).sum(), list(labels).index(segment))
        for segment in range(labels.max() + 1)
    ]
    assert sort_keys == sorted(sort_keys)
    nearest = brute_force.distances_to(
        points, brute_force.segment_means(points, labels)
    ).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.99
    return points, labels


@pytest.mark.parametrize(
    ("sizes", "spread"), [([4000, 1500, 500, 8], 1.0), ([3000, 2000, 1000], 0.001)]
)
def test_distributed_kmeans_candidates_match_brute_force(
    spark, tmp_path, sizes, spread
):
    raw = make_blobs(sizes, spread)
    scores = (
        models.compare_segment_counts(make_features_df(spark, raw), tmp_path)
        .orderBy("k")
        .collect()
    )
    centroids = current_run(spark, tmp_path).read("centers").toPandas()
    assert [row.k for row in scores] == [2, 3, 4, 5, 6]
    assert [row.chosen for row in scores] == [
        row is max(scores, key=lambda r: r.silhouette) for row in scores
    ]

    points = brute_force.z_scores(raw)
    for row in scores:
        scaled_centroids = (
            centroids[centroids.k == row.k][COLUMNS].to_numpy() - raw.mean(axis=0)
        ) / raw.std(axis=0)
        labels = brute_force.distances_to(points, scaled_centroids).argmin(axis=1)
        assert row.inertia == approx(brute_force.inertia(points, labels), rel=1e-3)
        assert row.inertia <= 1.05 * brute_force.inertia(
            points, brute_force.best_kmeans_labels(points, row.k)
        )
        assert row.silhouette == approx(
            brute_force.silhouette_scores(points, labels).mean(), abs=0.01
        )


def test_assign_segments_supports_many_segments(spark):
    raw = make_blobs([1_300], 1.0)
    features = make_features_df(spark, raw, segment=np.arange(1_300, dtype=np.int32))
    result = (
        assign_segments(features.drop("segment"), features.where("segment <= 1000"))
        .orderBy("actor")
        .toPandas()
    )
    scaled = brute_force.z_scores(raw)
    distances = brute_force.distances_to(scaled[1_001:], scaled[:1_001])
    assert list(result["segment"]) == list(distances.argmin(axis=1))
    assert result["distance"].to_numpy() == approx(distances.min(axis=1))


def test_prior_year_features_are_assigned_to_nearest_current_centroid(spark, small_dir):
    prior_features = actor_features(
        read_panel(spark, small_dir), anchors=queries.PRIOR_YEAR_ANCHORS
    ).toDF(*KEY, *"abcd")
    result = queries.segment_migration(spark, small_dir).join(
        load_actor_features(spark, small_dir), KEY
    )
    result = result.join(prior_features, KEY, "left").toPandas()
    assert result["moved"].dropna().any() and result["moved"].isna().any()
    assert (result["moved"].isna() == result["a"].isna()).all()
    for _, market in result.groupby("market_id"):
        current = market[COLUMNS].to_numpy()
        matched = market.dropna()
        prior_scaled = (matched[list("abcd")].to_numpy() - current.mean(0)) / np.where(
            current.std(0) < 1e-9, np.inf, current.std(0)
        )
        centroids = brute_force.segment_means(*check_labelling(market))
        assert list(matched["earlier_segment"]) == list(
            brute_force.distances_to(prior_scaled, centroids).argmin(axis=1)
        )
        assert list(matched["moved"]) == list(
            matched["earlier_segment"] != matched["segment"]
        )


def test_pooled_segments_are_stored_with_their_centroids(spark, six_actors, tmp_path):
    assert models.segment_pool(actor_features(six_actors), tmp_path).count() == 6
    centroids = (
        current_run(spark, tmp_path)
        .read("centers")
        .select("segment", "segment_size", "growth_2021")
    )
    assert_same_rows(centroids, [(0, 2, 0.8), (1, 2, 0.0625), (2, 2, -0.0025)])


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_kmeans_refine_matches_lloyds_algorithm(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    features = load_actor_features(spark, data_dir)
    result = (
        kmeans_refine(features, read_analyst_labels(spark, data_dir))
        .join(features, KEY)
        .toPandas()
    )
    points = brute_force.z_scores(result[COLUMNS])
    seed_labels = result["given_segment"].to_numpy()
    has_label = ~np.isnan(seed_labels)
    assert (len(result), has_label.sum()) == (
        features.count(),
        load_labelled_features(spark, data_dir).count(),
    )
    centroids = brute_force.lloyd_kmeans(
        points, brute_force.segment_means(points[has_label], seed_labels[has_label])
    )
    distances = brute_force.distances_to(points, centroids)
    assert list(result["segment"]) == list(
        np.unique(seed_labels[has_label])[distances.argmin(axis=1)]
    )
    assert result["distance"].to_numpy() == approx(distances.min(axis=1), abs=1e-9)


def test_kmeans_refine_supports_many_segments(spark):
    raw = make_blobs([60], 1.0)
    features = make_features_df(spark, raw, segment=np.arange(60, dtype=np.int32) % 20)
    result = (
        kmeans_refine(features.drop("segment"), features).orderBy("actor").toPandas()
    )
    scaled = brute_force.z_scores(raw)
    centroids = brute_force.lloyd_kmeans(
        scaled, brute_force.segment_means(scaled, np.arange(60) % 20)
    )
    assert list(result["segment"]) == list(
        brute_force.distances_to(scaled, centroids).argmin(axis=1)
    )
