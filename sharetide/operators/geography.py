"""Cross-market aggregations at country, region and world level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetide.conventions import MARKET_KEYS, Keys
from sharetide.functions.arithmetic import growth
from sharetide.functions.quarters import QUARTERS_PER_YEAR, calendar_lag
from sharetide.operators.groups import (
    join_lookup,
    join_lookup_salted,
    repartition_for_grouping,
)
from sharetide.operators.series import explode_quarter_bitmaps, quarter_bitmaps
from sharetide.operators.structure import concentration_with_totals
from sharetide.operators.trend import period_totals

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def _with_country(panel: DataFrame, markets: DataFrame) -> DataFrame:
    """Add ``country_label`` to the panel, dropping markets whose country is unknown."""
    return join_lookup_salted(
        panel,
        markets.select(*MARKET_KEYS, "country_label").filter(
            F.isnotnull("country_label")
        ),
        MARKET_KEYS,
    )


def _aggregate_geo_levels(
    df: DataFrame, markets: DataFrame, keys: Keys, *aggregates: Column
) -> DataFrame:
    """Aggregate per-market rows by ``keys`` at country, region and world level."""
    geo_df = join_lookup(
        df,
        markets.select(*MARKET_KEYS, "region_label", "country_label"),
        MARKET_KEYS,
        "left",
    )
    level = F.lit(["country", "region", "world"])[
        F.grouping("region_label") + F.grouping("country_label")
    ]
    group_keys = [*keys, "region_label", "country_label"]
    return geo_df.groupingSets(
        [group_keys, group_keys[:-1], group_keys[:-2]], *group_keys
    ).agg(level.alias("level"), *aggregates)


def region_rollup(panel: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute quarterly totals, market counts, distinct actor counts and YoY growth at country, region and world level.

    Markets missing from ``markets`` get a null region and country. The panel itself is never joined or expanded: totals
    come from one row per market and quarter, and distinct actor counts from one quarter bitmap per market and actor.
    """
    geo_keys = ["level", "region_label", "country_label"]
    measures = ["total_subscribers", "n_markets", "n_actors"]
    aggregates = F.sum("total_subscribers").alias("total_subscribers"), F.count(
        "*"
    ).alias("n_markets")
    totals = _aggregate_geo_levels(
        period_totals(panel), markets, ["quarter"], *aggregates
    )
    actor_counts = (
        _aggregate_geo_levels(
            quarter_bitmaps(panel, MARKET_KEYS),
            markets,
            ["actor", "span"],
            F.bit_or("seen").alias("seen"),
        )
        .groupBy(*geo_keys, "span", "seen")
        .agg(F.count("*").alias("n_actors"))
    )
    prior_year_total = calendar_lag("total_subscribers", QUARTERS_PER_YEAR, geo_keys)
    return (
        totals.unionByName(
            explode_quarter_bitmaps(actor_counts), allowMissingColumns=True
        )
        .groupBy(*geo_keys, "quarter")
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
        .withColumn("yoy_growth", growth("total_subscribers", prior_year_total))
    )


def country_concentration(panel: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute concentration per country and quarter, after summing each actor's subscribers across its local markets."""
    actor_totals = (
        _with_country(panel.filter(F.isnotnull("subscribers")), markets)
        .groupBy("country_label", "quarter", "actor")
        .agg(F.sum("subscribers").alias("subscribers"))
    )
    return concentration_with_totals(actor_totals, by=["country_label"]).select(
        "country_label",
        "quarter",
        F.col("active_actors").alias("n_actors"),
        "total_subscribers",
        "hhi",
        "cr4",
        "cr8",
    )


def actor_footprint(panel: DataFrame) -> DataFrame:
    """Compute markets served, markets led (including ties) and worldwide share per actor and quarter."""
    period_keys = [*MARKET_KEYS, "quarter"]
    non_null_df = panel.filter(F.isnotnull("subscribers")).select(
        *period_keys, "actor", "subscribers"
    )
    period_max = non_null_df.groupBy(*period_keys).agg(
        F.max("subscribers").alias("highest")
    )
    flagged_df = join_lookup_salted(non_null_df, period_max, period_keys).withColumn(
        "leads", F.col("subscribers") == F.col("highest")
    )
    footprint = (
        repartition_for_grouping(flagged_df, ["actor", "quarter"], sized_by=non_null_df)
        .groupBy(*period_keys, "actor")
        .agg(F.sum("subscribers").alias("total"), F.bool_or("leads").alias("leads"))
        .groupBy("actor", "quarter")
        .agg(
            F.count("*").alias("n_markets"),
            F.count_if("leads").alias("markets_led"),
            F.sum("total").alias("total_subscribers"),
        )
    )
    # Safe to broadcast: one row per quarter, so at most 40,000 rows with four-digit years.
    world_totals = F.broadcast(
        non_null_df.groupBy("quarter").agg(F.sum("subscribers").alias("world_total"))
    )
    return footprint.join(world_totals, "quarter").select(
        *footprint.columns,
        F.try_divide("total_subscribers", "world_total").alias("world_share"),
    )


def approx_actor_counts(panel: DataFrame, markets: DataFrame) -> DataFrame:
    """Count rows and estimate distinct actors per country and quarter, and across all quarters as ``all``.

    Only HLL sketches are shuffled. Actor names are hashed first, because a sketch would skip an empty string.
    """
    quarterly_sketches = (
        _with_country(panel, markets)
        .groupBy("country_label", "quarter")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("actor"), _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        quarterly_sketches.withColumn(
            "quarter", F.explode(F.array("quarter", F.lit("all")))
        )
        .groupBy("country_label", "quarter")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_actors"),
        )
    )


def approx_size_quantiles(
    panel: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate subscriber percentiles per quarter across all markets, using mergeable quantile summaries."""
    quantiles = F.percentile_approx(
        "subscribers", [pct / 100 for pct in percentiles], _RANK_ACCURACY
    )
    return (
        panel.filter(F.isnotnull("subscribers"))
        .groupBy("quarter")
        .agg(F.count("*").alias("n_values"), quantiles.alias("quantiles"))
        .select(
            "quarter",
            "n_values",
            F.posexplode("quantiles").alias("place", "subscribers"),
        )
        .select(
            "quarter",
            F.lit(list(percentiles))[F.col("place")].alias("pct"),
            "n_values",
            "subscribers",
        )
    )
