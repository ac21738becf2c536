"""Queries that aggregate the panel at country, region and world level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharetide.operators import geography
from sharetide.queries.trend import PRIOR_YEAR_QUARTER_EXPR
from sharetide.sources.tables import read_panel, read_table


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up subscriber totals to country, region and world level, with year-over-year growth."""
    return geography.region_rollup(
        read_panel(spark, data_dir), read_table(spark, data_dir, "markets")
    )


REGION_ROLLUP_SQL = f"""
WITH totals AS (
    SELECT ['country', 'region', 'world'][grouping(region_label) + grouping(country_label) + 1] AS level,
           region_label, country_label, quarter, sum(subscribers)::BIGINT AS total_subscribers,
           count(DISTINCT market_id) AS n_markets, count(DISTINCT actor) AS n_actors
    FROM subscriber_panel LEFT JOIN markets USING (market_id) GROUP BY quarter, ROLLUP (region_label, country_label)
)
SELECT later.*, later.total_subscribers / nullif(earlier.total_subscribers, 0) - 1 AS yoy_growth
FROM totals later LEFT JOIN totals earlier
  ON earlier.level = later.level AND earlier.region_label IS NOT DISTINCT FROM later.region_label
 AND earlier.country_label IS NOT DISTINCT FROM later.country_label AND earlier.quarter = {PRIOR_YEAR_QUARTER_EXPR}"""


def country_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute concentration metrics per country and quarter from each actor's national total."""
    return geography.country_concentration(
        read_panel(spark, data_dir), read_table(spark, data_dir, "markets")
    )


COUNTRY_CONCENTRATION_SQL = """
WITH national AS (
    SELECT country_label, quarter, sum(subscribers) AS figure FROM subscriber_panel JOIN markets USING (market_id)
    WHERE subscribers IS NOT NULL AND country_label IS NOT NULL GROUP BY country_label, quarter, actor
), shares AS (
    SELECT *, figure / nullif(sum(figure) OVER (PARTITION BY country_label, quarter), 0) AS share,
           row_number() OVER (PARTITION BY country_label, quarter ORDER BY figure DESC) AS place
    FROM national
)
SELECT country_label, quarter, count(*) AS n_actors, sum(figure)::BIGINT AS total_subscribers,
       coalesce(10000 * sum(share * share), 0) AS hhi, coalesce(sum(share) FILTER (place <= 4), 0) AS cr4,
       coalesce(sum(share) FILTER (place <= 8), 0) AS cr8
FROM shares GROUP BY country_label, quarter"""


def actor_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's markets served, markets led and worldwide share per quarter."""
    return geography.actor_footprint(read_panel(spark, data_dir))


ACTOR_FOOTPRINT_SQL = """
SELECT actor, quarter, count(DISTINCT market_id) AS n_markets,
       count(DISTINCT market_id) FILTER (subscribers = highest) AS markets_led,
       sum(subscribers)::BIGINT AS total_subscribers, total_subscribers / nullif(max(world), 0) AS world_share
FROM (SELECT *, max(subscribers) OVER (PARTITION BY market_id, quarter) AS highest,
             sum(subscribers) OVER (PARTITION BY quarter) AS world
      FROM subscriber_panel WHERE subscribers IS NOT NULL)
GROUP BY actor, quarter"""


def approx_actor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct actor counts per country, by quarter and overall."""
    return geography.approx_actor_counts(
        read_panel(spark, data_dir), read_table(spark, data_dir, "markets")
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of actor size per quarter."""
    return geography.approx_size_quantiles(read_panel(spark, data_dir))
