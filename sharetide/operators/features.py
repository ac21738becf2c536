"""Size and growth features for actor segmentation, and the reasons actors are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetide.conventions import DEFAULT_ANCHORS, MARKET_KEYS, Anchors, Keys
from sharetide.functions.arithmetic import clip, growth
from sharetide.operators.groups import markets_optional
from sharetide.operators.quality import require_quarters, require_unique_keys
from sharetide.operators.reshape import quarantine_duplicate_keys
from sharetide.operators.series import absent_quarters, actor_series

# Growth is clipped so that a tiny base cannot dominate the standardised features.
GROWTH_BOUNDS = (-1.0, 2.0)

_ANCHOR_VALUES = ("base_value", "start_value", "end_value")


def _actor_exclusion_reason() -> Column:
    """Return the exclusion reason based on an actor's own rows, or null if the actor is eligible."""
    base, start, end = map(F.col, _ANCHOR_VALUES)
    return (
        F.when(F.col("n_rows") > F.col("n_quarters"), "duplicate_keys")
        .when(F.col("n_quarters") < F.col("market_quarters"), "partial_coverage")
        .when(base.isNull() | start.isNull() | end.isNull(), "null_value")
        .when((base == 0) | (start == 0), "zero_base")
        .when(end < 0, "negative_size")
    )


@markets_optional
def feature_exclusions(
    panel: DataFrame, *, by: Keys = MARKET_KEYS, anchors: Anchors = DEFAULT_ANCHORS
) -> DataFrame:
    """Return the actors excluded from `actor_features`, each with the first ``reason`` that applies."""
    return exclusions_from_series(
        actor_series(panel, by=by, anchors=anchors), by, anchors
    )


def exclusions_from_series(series: DataFrame, by: Keys, anchors: Anchors) -> DataFrame:
    """Compute `feature_exclusions` from an `actor_series` built with the same ``anchors``."""
    reason = F.when(
        F.size(absent_quarters(anchors.quarters)) > 0, "missing_anchor"
    ).otherwise(_actor_exclusion_reason())
    return series.select(*by, "actor", reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


@markets_optional
def growth_rates(
    panel: DataFrame, *, by: Keys = MARKET_KEYS, anchors: Anchors = DEFAULT_ANCHORS
) -> DataFrame:
    """Return the three anchor values and both unclipped growth rates for each eligible actor.

    An eligible actor has exactly one row in every quarter of its market, non-zero bases and a non-negative size.
    """
    return _rates_from_series(actor_series(panel, by=by, anchors=anchors), by, anchors)


def _rates_from_series(series: DataFrame, by: Keys, anchors: Anchors) -> DataFrame:
    prior_growth_col, recent_growth_col = anchors.growth_columns
    return series.filter(_actor_exclusion_reason().isNull()).select(
        *by,
        "actor",
        *_ANCHOR_VALUES,
        growth("start_value", "base_value").alias(prior_growth_col),
        growth("end_value", "start_value").alias(recent_growth_col),
    )


def with_features(
    rates: DataFrame,
    *,
    anchors: Anchors = DEFAULT_ANCHORS,
    bounds: tuple[float, float] = GROWTH_BOUNDS,
) -> DataFrame:
    """Clip `growth_rates`, then add ``log_size`` and ``deceleration``, which is positive if growth accelerated."""
    prior_growth_col, recent_growth_col = anchors.growth_columns
    clipped = rates.withColumns(
        {
            name: clip(F.col(name), bounds)
            for name in (prior_growth_col, recent_growth_col)
        }
    )
    return clipped.withColumns(
        {
            "log_size": F.log10(F.col("end_value") + 1.0),
            "deceleration": F.col(recent_growth_col) - F.col(prior_growth_col),
        }
    )


@markets_optional
def actor_features(
    panel: DataFrame,
    *,
    by: Keys = MARKET_KEYS,
    anchors: Anchors = DEFAULT_ANCHORS,
    bounds: tuple[float, float] = GROWTH_BOUNDS,
    strict: bool = False,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Compute log size, the two clipped `growth_rates` and their difference for every fully observed actor.

    Actors with any duplicate key are excluded. Those keys and their values are written to ``quarantine_dir``, if
    given. With ``strict``, a duplicate key or a market missing an anchor quarter raises an error instead.
    """
    if strict:
        require_unique_keys(panel, by=by)
        require_quarters(panel, anchors.quarters, by=by)
    df = (
        quarantine_duplicate_keys(panel, by, quarantine_dir)
        if quarantine_dir
        else panel
    )
    return features_from_series(
        actor_series(df, by=by, anchors=anchors), by, anchors, bounds
    )


def features_from_series(
    series: DataFrame,
    by: Keys,
    anchors: Anchors,
    bounds: tuple[float, float] = GROWTH_BOUNDS,
) -> DataFrame:
    """Compute `actor_features` from an `actor_series` built with the same ``anchors``."""
    features = with_features(
        _rates_from_series(series, by, anchors), anchors=anchors, bounds=bounds
    )
    return features.select(*by, "actor", *anchors.feature_columns)


@markets_optional
def clipped_growth(
    panel: DataFrame,
    *,
    by: Keys = MARKET_KEYS,
    anchors: Anchors = DEFAULT_ANCHORS,
    bounds: tuple[float, float] = GROWTH_BOUNDS,
) -> DataFrame:
    """Return the growth rates changed by clipping, so that small-base outliers stay visible."""
    return (
        growth_rates(panel, by=by, anchors=anchors)
        .unpivot([*by, "actor"], list(anchors.growth_columns), "feature", "raw_value")
        .withColumn("clipped_value", clip(F.col("raw_value"), bounds))
        .filter(F.col("clipped_value") != F.col("raw_value"))
    )
