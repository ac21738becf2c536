"""Profile existing segments and assign unlabelled actors to them.

``labels`` is any DataFrame with the market columns, ``actor`` and ``segment``, either supplied by analysts or produced
by clustering. Labels are deduplicated, and a null segment means unassigned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from sharetide.conventions import (
    DEFAULT_ANCHORS,
    FEATURE_COLUMNS,
    MARKET_KEYS,
    Anchors,
    Keys,
)
from sharetide.functions.vectors import (
    argmin,
    expand_sql_template,
    moments,
    squared_distances,
    z_scores,
)
from sharetide.operators.cohort import cohort_shares
from sharetide.operators.features import growth_rates, with_features
from sharetide.operators.groups import (
    MaterializedLookup,
    join_lookup,
    markets_optional,
    materialize_lookup,
    number_rows,
    top_n_per_group,
)
from sharetide.operators.scaling import SCALE, measured_scales
from sharetide.operators.trend import GROWTH_TOLERANCE
from sharetide.runtime import checkpoint

_CENTRES_PER_CHUNK = 512
_DISTANCE_TOLERANCE = 1e-6


def _distinct_non_null_labels(labels: DataFrame, by: Keys) -> DataFrame:
    return (
        labels.filter(F.isnotnull("segment")).select(*by, "actor", "segment").distinct()
    )


def with_segments(
    df: DataFrame, labels: DataFrame, *, by: Keys = MARKET_KEYS, how: str = "inner"
) -> DataFrame:
    """Join each actor's ``segment`` onto ``df``. ``how="left"`` keeps unlabelled actors, with a null segment."""
    return df.join(_distinct_non_null_labels(labels, by), [*by, "actor"], how)


def segment_points(points: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Select the growth-regime scatter plot data from features labelled by `with_segments`."""
    name = F.concat(F.lit("Segment "), "segment").alias("segment_name")
    return points.select(*by, "actor", "segment", name, "log_size", "deceleration")


def segment_centers(
    points: DataFrame,
    *,
    by: Keys = MARKET_KEYS,
    columns: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Compute each segment's size and centroid, in original units, from features labelled by `with_segments`."""
    return points.groupBy(*by, "segment").agg(
        F.count("*").alias("segment_size"),
        *[F.avg(name).alias(name) for name in columns],
    )


@markets_optional
def segment_members(labels: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Return each segment's members numbered in name order, as rows rather than a list to avoid truncation."""
    segment_keys = [*by, "segment"]
    members = _distinct_non_null_labels(labels, by)
    sizes = members.groupBy(*segment_keys).agg(F.count("*").alias("segment_size"))
    numbered = number_rows(members, segment_keys, ["actor"], sized_by=labels)
    return join_lookup(numbered, sizes, segment_keys).select(
        *segment_keys, "position", "actor", "segment_size"
    )


@markets_optional
def segment_net_adds(
    members: DataFrame, labels: DataFrame, *, by: Keys = MARKET_KEYS
) -> DataFrame:
    """Aggregate the net adds and share change of a `cohort` by segment. Unlabelled actors form the null segment."""
    market_window = Window.partitionBy(*by)
    return (
        with_segments(members, labels, by=by, how="left")
        .groupBy(*by, "segment")
        .agg(
            F.count("*").alias("n_actors"),
            *[F.sum(c).alias(c) for c in ("start_value", "end_value", "net_adds")],
        )
        .withColumns(
            {
                f"{anchor}_total": F.sum(f"{anchor}_value").over(market_window)
                for anchor in ("start", "end")
            }
        )
        .select(
            *by,
            "segment",
            "n_actors",
            F.col("start_value").alias("start_total"),
            F.col("end_value").alias("end_total"),
            "net_adds",
            F.try_divide("net_adds", "start_value").alias("growth"),
            cohort_shares()["share_delta"].alias("share_delta"),
        )
    )


@markets_optional
def leader_regimes(
    panel: DataFrame,
    labels: DataFrame,
    *,
    by: Keys = MARKET_KEYS,
    anchors: Anchors = DEFAULT_ANCHORS,
    top: int = 4,
) -> DataFrame:
    """Return the growth regime and segment of each market's ``top`` largest fully observed actors."""
    features = with_features(
        growth_rates(panel, by=by, anchors=anchors), anchors=anchors
    )
    leaders = top_n_per_group(
        features, by, [F.desc("end_value"), "actor"], top
    ).withColumnRenamed("position", "size_rank")
    net_adds = F.col("end_value") - F.col("start_value")
    regime = (
        F.when(net_adds < 0, "shrinking")
        .when(F.col("deceleration") > GROWTH_TOLERANCE, "accelerating")
        .when(F.col("deceleration") < -GROWTH_TOLERANCE, "slowing")
        .otherwise("steady")
    )
    return with_segments(leaders, labels, by=by, how="left").select(
        *by,
        "size_rank",
        "actor",
        net_adds.alias("net_adds"),
        regime.alias("regime"),
        "segment",
    )


def _standardize_pooled_features(
    features: DataFrame, labels: DataFrame, by: Keys, columns: Sequence[str]
) -> DataFrame:
    """Return all feature rows with their ``given_segment``, if any, and z-scores pooled across all markets."""
    df = with_segments(
        features.select(*by, "actor", *columns), labels, by=by, how="left"
    )
    df = checkpoint(df.withColumnRenamed("segment", "given_segment"))
    scale = df.agg(moments(columns)).first()[0]
    fields = [
        F.lit(scale[name]).cast("array<double>").alias(name)
        for name in ("mean", "deviation")
    ]
    return df.withColumn(SCALE, F.struct(*fields)).withColumns(z_scores(columns, SCALE))


def _compute_centroids(
    points: DataFrame, segment_col: str, dims: Sequence[str]
) -> DataFrame:
    grouped = points.filter(F.isnotnull(segment_col)).groupBy(
        F.col(segment_col).alias("segment")
    )
    return grouped.agg(F.array(*map(F.avg, dims)).alias("centre"))


def _assign_nearest_segment(
    points: DataFrame, centroids: MaterializedLookup, dims: Sequence[str]
) -> DataFrame:
    """Add the nearest centroid's ``segment`` and ``distance``, breaking ties by the lowest segment.

    The centroid table can be any size, so points are compared against it in bounded chunks, usually just one.
    The result is empty if there are no centroids.
    """
    n_chunks = (
        1
        + (centroids.rows.count() if centroids.n_rows is None else centroids.n_rows)
        // _CENTRES_PER_CHUNK
    )
    sorted_centroids = F.sort_array(F.collect_list(F.struct("segment", "centre")))
    chunks = centroids.rows.groupBy(
        F.pmod(F.hash("segment"), F.lit(n_chunks)).alias("_portion")
    ).agg(
        sorted_centroids["segment"].alias("_segments"),
        sorted_centroids["centre"].alias("_centres"),
    )
    replicated_points = points.withColumn(
        "_portion", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1)))
    )
    joined = join_lookup(
        replicated_points, centroids._replace(rows=chunks), ["_portion"]
    )
    joined = joined.withColumn(
        "_gaps",
        squared_distances(dims, "_centres", centroids.n_rows or _CENTRES_PER_CHUNK),
    )
    nearest = F.struct(
        F.array_min("_gaps").alias("gap"),
        F.col("_segments")[argmin("_gaps")].alias("segment"),
    )
    assigned = joined.withColumn("_best", nearest)
    if n_chunks > 1:
        assigned = assigned.groupBy(*points.columns).agg(F.min("_best").alias("_best"))
    return assigned.select(
        *points.columns, "_best.segment", F.sqrt("_best.gap").alias("distance")
    )


@markets_optional
def assign_segments(
    features: DataFrame,
    labels: DataFrame,
    *,
    by: Keys = MARKET_KEYS,
    columns: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Assign each unlabelled actor to the segment with the nearest centroid in pooled z-scores, without refitting."""
    dims = [f"z_{name}" for name in columns]
    points = _standardize_pooled_features(features, labels, by, columns)
    centroids = materialize_lookup(_compute_centroids(points, "given_segment", dims))
    assigned = _assign_nearest_segment(
        points.filter(F.isnull("given_segment")), centroids, dims
    )
    return assigned.select(*by, "actor", "segment", "distance")


@markets_optional
def kmeans_refine(
    features: DataFrame,
    labels: DataFrame,
    *,
    by: Keys = MARKET_KEYS,
    columns: Sequence[str] = FEATURE_COLUMNS,
    tolerance: float = 1e-4,
    max_iterations: int = 300,
) -> DataFrame:
    """Run k-means on all actors, initialized from the given segments' centroids and preserving their ids.

    Each iteration is one aggregation over all rows. A segment that becomes empty keeps its previous centroid.
    Iteration stops once the sum of squared centroid shifts is at most ``tolerance``.
    """
    dims = [f"z_{name}" for name in columns]
    points = _standardize_pooled_features(features, labels, by, columns)
    centroids = materialize_lookup(_compute_centroids(points, "given_segment", dims))
    squared_shift = F.expr(
        expand_sql_template("pow(centre[{i}] - before[{i}], 2)", dims, " + ")
    )
    for _ in range(max_iterations):
        means = _compute_centroids(
            _assign_nearest_segment(points, centroids, dims), "segment", dims
        )
        observation = Observation()
        joined = centroids.rows.toDF("segment", "before").join(means, "segment", "left")
        updated = joined.withColumn("centre", F.coalesce("centre", "before"))
        centroids = materialize_lookup(
            updated.observe(observation, F.sum(squared_shift).alias("total")).drop(
                "before"
            )
        )
        if (observation.get["total"] or 0) <= tolerance:
            break
    return _assign_nearest_segment(points, centroids, dims).select(
        *by, "actor", "given_segment", "segment", "distance"
    )


@markets_optional
def segment_migration(
    segments: DataFrame,
    earlier_features: DataFrame,
    *,
    by: Keys = MARKET_KEYS,
    columns: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Assign each actor's ``earlier_features`` to a current segment (``earlier_segment``) and flag if it ``moved``.

    ``segments`` holds checkpointed feature rows with their ``segment``. Earlier features are standardized with the
    same statistics and assigned to the nearest centroid in their market, breaking ties by the lowest segment.
    Both columns are null for an actor without earlier features.
    """
    scores = z_scores(columns, SCALE)
    scales = measured_scales(segments, by, columns)
    means = (
        join_lookup(segments, scales, by)
        .groupBy(*by, "segment")
        .agg(F.array(*map(F.avg, scores.values())).alias("at"))
    )
    centroids = means.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("segment", "at"))).alias("_centres")
    )
    earlier_points = join_lookup(
        join_lookup(earlier_features, scales, by).withColumns(scores), centroids, by
    )
    distances = F.transform(
        squared_distances(list(scores), "_centres.at", _CENTRES_PER_CHUNK),
        lambda x: F.sqrt(x),
    )
    is_nearest = F.transform(
        "_gaps", lambda distance: distance <= F.array_min("_gaps") + _DISTANCE_TOLERANCE
    )
    nearest = F.col("_centres")[F.array_position(is_nearest, True).cast("int") - 1][
        "segment"
    ].alias("earlier_segment")
    earlier_segments = earlier_points.withColumn("_gaps", distances).select(
        *by, "actor", nearest
    )
    joined = join_lookup(
        segments.select(*by, "actor", "segment"),
        earlier_segments,
        [*by, "actor"],
        "left",
    )
    return joined.withColumn("moved", F.col("earlier_segment") != F.col("segment"))
