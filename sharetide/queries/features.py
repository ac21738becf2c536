"""Queries that compute actor features and profile the analyst-labelled segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharetide.conventions import FEATURE_COLUMNS
from sharetide.operators import features, scaling, segments
from sharetide.operators.cohort import cohort
from sharetide.queries.attribution import COHORT_CTE
from sharetide.queries.inputs import (
    read_analyst_labels,
    load_actor_features,
    load_labelled_features,
    quarantine_folder,
)
from sharetide.queries.quality import COVERAGE_CTE
from sharetide.runtime import checkpoint
from sharetide.sources.tables import read_panel

LABELS_CTE = "given AS (SELECT DISTINCT market_id, actor, segment FROM segment_labels WHERE segment IS NOT NULL)"

FEATURES_CTE = f"""{COVERAGE_CTE}, anchored AS (
    SELECT * FROM coverage JOIN (
        SELECT market_id, actor, max(subscribers) FILTER (quarter = '2021Q1') AS a,
               max(subscribers) FILTER (quarter = '2021Q4') AS b, max(subscribers) FILTER (quarter = '2022Q4') AS c
        FROM subscriber_panel GROUP BY market_id, actor
    ) USING (market_id, actor)
), rates AS (
    SELECT market_id, actor, a AS base_value, b AS start_value, c AS end_value,
           b / a - 1 AS growth_2021, c / b - 1 AS growth_2022
    FROM anchored WHERE n_rows = market_quarters AND n_quarters = market_quarters AND a <> 0 AND b <> 0 AND c >= 0
), features AS (
    SELECT *, growth_2022 - growth_2021 AS deceleration
    FROM (SELECT market_id, actor, log10(end_value + 1) AS log_size,
                 least(greatest(growth_2021, -1), 2) AS growth_2021, least(greatest(growth_2022, -1), 2) AS growth_2022
          FROM rates)
)"""

POINTS_CTE = f"{FEATURES_CTE}, {LABELS_CTE}, points AS (SELECT * FROM features JOIN given USING (market_id, actor))"

# Z-score expressions for the four features. The enclosing query must define a window named w.
Z_SCORES = ", ".join(
    f"if(stddev_pop({name}) OVER w < 1e-9, 0, ({name} - avg({name}) OVER w) / stddev_pop({name}) OVER w) AS z_{name}"
    for name in FEATURE_COLUMNS
)


def actor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size and growth features for every fully observed actor."""
    quarantine_dir = quarantine_folder(spark, "actor_features")
    return features.actor_features(
        read_panel(spark, data_dir), quarantine_dir=quarantine_dir
    )


ACTOR_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchor-quarter subscriber counts and unclipped growth rates for each feature row."""
    return features.growth_rates(read_panel(spark, data_dir))


GROWTH_RATES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM rates"


def feature_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the actors excluded from the feature table, with the reason for each."""
    return features.feature_exclusions(read_panel(spark, data_dir))


FEATURE_EXCLUSIONS_SQL = f"""WITH {FEATURES_CTE}
SELECT market_id, actor,
       CASE WHEN NOT list_has_all(quarters, ['2021Q1', '2021Q4', '2022Q4']) THEN 'missing_anchor'
            WHEN n_rows > n_quarters THEN 'duplicate_keys'
            WHEN n_quarters < market_quarters THEN 'partial_coverage'
            WHEN a IS NULL OR b IS NULL OR c IS NULL THEN 'null_value'
            WHEN a = 0 OR b = 0 THEN 'zero_base'
            WHEN c < 0 THEN 'negative_size' END AS reason
FROM anchored WHERE reason IS NOT NULL"""


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and clipped values of every growth rate outside the clipping bounds."""
    return features.clipped_growth(read_panel(spark, data_dir))


WINSORIZE_SQL = f"""WITH {FEATURES_CTE}
SELECT market_id, actor, feature, raw_value, if(raw_value > 2, 2, -1)::DOUBLE AS clipped_value
FROM rates UNPIVOT (raw_value FOR feature IN (growth_2021, growth_2022)) WHERE raw_value NOT BETWEEN -1 AND 2"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features to z-scores within each market."""
    return scaling.standardize(checkpoint(load_actor_features(spark, data_dir))).drop(
        *FEATURE_COLUMNS
    )


STANDARDIZE_SQL = f"""WITH {FEATURES_CTE}
SELECT market_id, actor, {Z_SCORES} FROM features WINDOW w AS (PARTITION BY market_id)"""


def segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the growth segment scatter plot."""
    return segments.segment_points(load_labelled_features(spark, data_dir))


SEGMENT_POINTS_SQL = f"""WITH {POINTS_CTE}
SELECT market_id, actor, segment, 'Segment ' || segment AS segment_name, log_size, deceleration FROM points"""


def segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members and size of each segment per market."""
    return segments.segment_members(read_analyst_labels(spark, data_dir))


SEGMENT_MEMBERS_SQL = f"""WITH {LABELS_CTE}
SELECT market_id, segment, row_number() OVER (PARTITION BY market_id, segment ORDER BY actor) AS position, actor,
       count(*) OVER (PARTITION BY market_id, segment) AS segment_size
FROM given"""


def segment_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's centroid in the original feature units."""
    return segments.segment_centers(load_labelled_features(spark, data_dir))


SEGMENT_CENTERS_SQL = f"""WITH {POINTS_CTE}
SELECT market_id, segment, count(*) AS segment_size, {", ".join(f"avg({name}) AS {name}" for name in FEATURE_COLUMNS)}
FROM points GROUP BY market_id, segment"""


def segment_net_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net adds and share change per segment."""
    return segments.segment_net_adds(
        cohort(read_panel(spark, data_dir)), read_analyst_labels(spark, data_dir)
    )


SEGMENT_NET_ADDS_SQL = f"""WITH {COHORT_CTE}, {LABELS_CTE}
SELECT market_id, segment, count(*) AS n_actors, sum(start_value)::BIGINT AS start_total,
       sum(end_value)::BIGINT AS end_total, sum(net_adds)::BIGINT AS net_adds,
       sum(net_adds) / nullif(sum(start_value), 0) AS growth, sum(share_delta) AS share_delta
FROM cohort_shares LEFT JOIN given USING (market_id, actor) GROUP BY market_id, segment"""


def leader_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each market's four largest fully observed actors as shrinking, accelerating, slowing or steady."""
    return segments.leader_regimes(
        read_panel(spark, data_dir), read_analyst_labels(spark, data_dir)
    )


LEADER_REGIMES_SQL = f"""WITH {FEATURES_CTE}, {LABELS_CTE}
SELECT market_id, row_number() OVER (PARTITION BY market_id ORDER BY end_value DESC, actor) AS size_rank, actor,
       end_value - start_value AS net_adds,
       CASE WHEN net_adds < 0 THEN 'shrinking' WHEN deceleration > 1e-9 THEN 'accelerating'
            WHEN deceleration < -1e-9 THEN 'slowing' ELSE 'steady' END AS regime,
       segment
FROM rates JOIN features USING (market_id, actor) LEFT JOIN given USING (market_id, actor) QUALIFY size_rank <= 4"""
