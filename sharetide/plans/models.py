"""Fit segmentation models and surrogate forests, and write the results. A rerun replaces the previous run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sharetide.conventions import (
    DEFAULT_ANCHORS,
    FEATURE_COLUMNS,
    MARKET_KEYS,
    Anchors,
    Keys,
)
from sharetide.operators import clustering
from sharetide.operators.features import actor_features
from sharetide.operators.forest import Forest, forest_scores
from sharetide.operators.kmeans import SEARCH, Search
from sharetide.operators.segments import segment_centers
from sharetide.operators.surrogate import fit_forest, shap_summary, spread_points
from sharetide.runtime import checkpoint
from sharetide.sources.store import publishing


def segment_markets(
    panel: DataFrame,
    out_dir: str,
    *,
    by: Keys = MARKET_KEYS,
    anchors: Anchors = DEFAULT_ANCHORS,
    search: Search = SEARCH,
) -> DataFrame:
    """Cluster actors per market and write ``labels``, ``centers`` and ``unclustered_markets``. Returns the labels."""
    columns = anchors.feature_columns
    features = checkpoint(actor_features(panel, by=by, anchors=anchors))
    labels = clustering.cluster_actors(features, by=by, columns=columns, search=search)
    with publishing(panel.sparkSession, out_dir) as run:
        tables = {
            "labels": labels.drop(*columns),
            "centers": segment_centers(labels, by=by, columns=columns),
            "unclustered_markets": clustering.unclustered_markets(
                panel, features, labels, by=by
            ),
        }
        return run.write_all(tables)["labels"]


def segment_pool(
    features: DataFrame,
    out_dir: str,
    *,
    by: Keys = MARKET_KEYS,
    columns: Sequence[str] = FEATURE_COLUMNS,
    search: Search = SEARCH,
) -> DataFrame:
    """Cluster actors pooled across all markets and write ``labels`` and ``centers``. Returns the labels."""
    labels = clustering.cluster_all_markets(
        features, by=by, columns=columns, search=search
    )
    with publishing(features.sparkSession, out_dir) as run:
        tables = {
            "labels": labels.drop(*columns),
            "centers": segment_centers(labels, by=[], columns=columns),
        }
        return run.write_all(tables)["labels"]


def compare_segment_counts(
    features: DataFrame,
    out_dir: str,
    *,
    by: Keys = MARKET_KEYS,
    columns: Sequence[str] = FEATURE_COLUMNS,
    search: Search = SEARCH,
) -> DataFrame:
    """Score each candidate k on the pooled markets and write ``scores`` and ``centers``. Returns the scores."""
    selection = clustering.select_k(features, by=by, columns=columns, search=search)
    with publishing(features.sparkSession, out_dir) as run:
        return run.write_all(selection._asdict())["scores"]


def train_surrogate(
    points: DataFrame, out_dir: str, *, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Fit a forest to labelled ``points`` and save it as ``forest_trees``. Returns the points with predictions."""
    points = checkpoint(points)
    with publishing(points.sparkSession, out_dir) as run:
        trees = run.write("forest_trees", fit_forest(points, columns=columns))
    return forest_scores(
        spread_points(points), Forest(trees, columns, fits_in_memory=True)
    ).drop(*columns)


def explain_pool(
    points: DataFrame, out_dir: str, *, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Fit a forest to labelled ``points`` and write its SHAP summary to ``importance``. Returns the summary."""
    with publishing(points.sparkSession, out_dir) as run:
        return run.write("importance", shap_summary(points, columns=columns))
