"""Queries for k-means segmentation and silhouette scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharetide.conventions import FEATURE_COLUMNS, MARKET_KEYS, Anchors
from sharetide.operators import clustering, segments
from sharetide.operators import silhouette as separation
from sharetide.operators.features import actor_features
from sharetide.plans import models
from sharetide.queries.features import POINTS_CTE, Z_SCORES
from sharetide.queries.inputs import (
    read_analyst_labels,
    load_actor_features,
    load_labelled_features,
)
from sharetide.runtime import run_concurrently, scratch_folder
from sharetide.sources.tables import read_panel

PRIOR_YEAR_ANCHORS = Anchors("2020Q1", "2020Q4", "2021Q4")

Z_VECTOR = f"[{', '.join(f'z_{name}' for name in FEATURE_COLUMNS)}]"
MEAN_Z_VECTOR = f"[{', '.join(f'avg(z_{name})' for name in FEATURE_COLUMNS)}]"


def cluster_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster actors into growth segments separately for each market."""
    return models.segment_markets(
        read_panel(spark, data_dir), scratch_folder(spark, "market-segments")
    )


def cluster_all_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster actors from all markets into a single set of growth segments."""
    return models.segment_pool(
        load_actor_features(spark, data_dir), scratch_folder(spark, "pooled-segments")
    )


def kmeans_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign actors from all markets to four growth segments using k-means."""
    return clustering.kmeans_labels(load_actor_features(spark, data_dir), k=4)


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inertia and silhouette score for each candidate number of segments."""
    return models.compare_segment_counts(
        load_actor_features(spark, data_dir), scratch_folder(spark, "segment-counts")
    )


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of each market's segments across five random seeds."""
    return clustering.segment_stability(load_actor_features(spark, data_dir))


def segment_migration(
    spark: SparkSession, data_dir: str, prior_anchors: Anchors = PRIOR_YEAR_ANCHORS
) -> DataFrame:
    """Compare each actor's current segment with the one predicted from its features at ``prior_anchors``."""
    panel = read_panel(spark, data_dir)
    current_segments, prior_features = run_concurrently(
        spark,
        lambda: clustering.cluster_actors(actor_features(panel)),
        lambda: actor_features(panel, anchors=prior_anchors),
    )
    return segments.segment_migration(
        current_segments, prior_features.toDF(*MARKET_KEYS, "actor", *FEATURE_COLUMNS)
    )


def kmeans_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the analyst-labelled segments with k-means and extend them to all actors."""
    return segments.kmeans_refine(
        load_actor_features(spark, data_dir), read_analyst_labels(spark, data_dir)
    )


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unlabelled actor to the analyst-labelled segment with the nearest centroid."""
    return segments.assign_segments(
        load_actor_features(spark, data_dir), read_analyst_labels(spark, data_dir)
    )


ASSIGN_SEGMENTS_SQL = f"""WITH {POINTS_CTE}, scaled AS (
    SELECT market_id, actor, {Z_SCORES} FROM features WINDOW w AS ()
), centres AS (
    SELECT segment, {MEAN_Z_VECTOR} AS centre FROM scaled JOIN given USING (market_id, actor) GROUP BY segment
)
SELECT market_id, actor, segment, list_distance({Z_VECTOR}, centre) AS distance
FROM (SELECT * FROM scaled ANTI JOIN given USING (market_id, actor)), centres
QUALIFY row_number() OVER (PARTITION BY market_id, actor ORDER BY distance, segment) = 1"""


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score of the analyst-labelled segments in each market."""
    return separation.silhouette(load_labelled_features(spark, data_dir))


SILHOUETTE_SQL = f"""WITH {POINTS_CTE}, scaled AS (
    SELECT market_id, actor, segment, {Z_VECTOR} AS z
    FROM (SELECT market_id, actor, segment, {Z_SCORES} FROM points WINDOW w AS (PARTITION BY market_id))
), distances AS (
    SELECT market_id, p.actor, p.segment, q.segment AS towards,
           avg(list_distance(p.z, q.z)) FILTER (p.actor <> q.actor) AS distance
    FROM scaled p JOIN scaled q USING (market_id) GROUP BY ALL
), sides AS (
    SELECT market_id, segment, min(distance) FILTER (towards = segment) AS own,
           min(distance) FILTER (towards <> segment) AS far
    FROM distances GROUP BY market_id, actor, segment
)
SELECT market_id, count(*) AS n_points, count(DISTINCT segment) AS n_segments,
       if(n_segments BETWEEN 2 AND n_points - 1, avg(coalesce((far - own) / nullif(greatest(own, far), 0), 0)), NULL)
           AS silhouette
FROM sides GROUP BY market_id"""


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score of the analyst-labelled segments, pooled across all markets."""
    return separation.silhouette_estimate(load_labelled_features(spark, data_dir))
