"""Market structure: shares, rankings and concentration.

Shares are relative to the whole market. Partially observed actors are included, duplicate rows count separately, and
null values are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetide.conventions import DEFAULT_ANCHORS, MARKET_KEYS, Keys
from sharetide.functions.arithmetic import zero_if_null, squared, sum_where
from sharetide.functions.quarters import row_lag
from sharetide.operators.groups import (
    join_lookup,
    join_lookup_salted,
    markets_optional,
    number_rows,
    top_n_per_group,
)
from sharetide.operators.reshape import filter_quarters
from sharetide.operators.trend import momentum, period_totals, with_growth

# Antitrust convention: the Herfindahl-Hirschman index (HHI) ranges up to 10,000; above 2,500 is highly concentrated.
HHI_SCALE = 10_000
HIGH_HHI = 2_500
HHI_TOLERANCE = 1e-6
RATIO_SIZES = (4, 8)


def _hhi(sum_of_squares: str, total: str) -> Column:
    return zero_if_null(HHI_SCALE * F.try_divide(sum_of_squares, squared(total)))


def highly_concentrated() -> Column:
    """Flag rows whose ``hhi`` is above the antitrust threshold."""
    return F.col("hhi") - HIGH_HHI > HHI_TOLERANCE


@markets_optional
def market_share(panel: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Add each row's ``share`` of its market and quarter; null if ``subscribers`` is null or the total is 0."""
    totals = period_totals(panel, by=by)
    return join_lookup_salted(panel, totals, [*by, "quarter"]).select(
        *panel.columns, F.try_divide("subscribers", "total_subscribers").alias("share")
    )


@markets_optional
def period_rank(panel: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Assign each row a unique rank in its market and quarter: largest first, nulls last, ties broken by name."""
    ranked = number_rows(panel, [*by, "quarter"], [F.desc("subscribers"), "actor"])
    return ranked.select(
        *by, "quarter", F.col("position").alias("size_rank"), "actor", "subscribers"
    )


@markets_optional
def market_leaders(
    panel: DataFrame, *, by: Keys = MARKET_KEYS, top: int = max(RATIO_SIZES)
) -> DataFrame:
    """Return the ``top`` largest rows per market and quarter, with their individual and cumulative shares."""
    period_keys = [*by, "quarter"]
    leaders = top_n_per_group(
        panel.filter(F.isnotnull("subscribers")),
        period_keys,
        [F.desc("subscribers"), "actor"],
        top,
    )
    running_total = F.sum("subscribers").over(
        Window.partitionBy(*period_keys).orderBy("position")
    )
    return leaders.join(period_totals(panel, by=by), period_keys).select(
        *period_keys,
        F.col("position").alias("size_rank"),
        "actor",
        "subscribers",
        F.try_divide("subscribers", "total_subscribers").alias("share"),
        F.try_divide(running_total, "total_subscribers").alias("cumulative_share"),
    )


def concentration_with_totals(
    panel: DataFrame, *, by: Keys = MARKET_KEYS, sizes: Sequence[int] = RATIO_SIZES
) -> DataFrame:
    """Compute `concentration` and keep the intermediate `period_totals` columns.

    Per-row shares are never computed: the HHI is the sum of squares over the squared sum, a plain aggregate, and the
    concentration ratios need only the largest rows.
    """
    period_keys = [*by, "quarter"]
    totals = panel.groupBy(*period_keys).agg(
        F.sum("subscribers").alias("total_subscribers"),
        F.count("*").alias("active_actors"),
        F.sum(squared("subscribers")).alias("squares"),
    )
    top_n_totals = (
        top_n_per_group(
            panel.select(*period_keys, "subscribers"),
            period_keys,
            [F.desc("subscribers")],
            max(sizes),
        )
        .groupBy(*period_keys)
        .agg(
            *[
                sum_where(F.col("position") <= n, "subscribers").alias(f"top{n}")
                for n in sizes
            ]
        )
    )
    return totals.join(top_n_totals, period_keys).select(
        *period_keys,
        "total_subscribers",
        "active_actors",
        _hhi("squares", "total_subscribers").alias("hhi"),
        *[
            zero_if_null(F.try_divide(f"top{n}", "total_subscribers")).alias(f"cr{n}")
            for n in sizes
        ],
    )


@markets_optional
def concentration(
    panel: DataFrame, *, by: Keys = MARKET_KEYS, sizes: Sequence[int] = RATIO_SIZES
) -> DataFrame:
    """Compute ``hhi`` and the top-N concentration ratios (``cr4``, ``cr8`` and so on) per market and quarter.

    All metrics are 0 where the total is 0 or null. Each ratio includes at most N rows, even with ties.
    """
    return concentration_with_totals(panel, by=by, sizes=sizes).drop(
        "total_subscribers", "active_actors"
    )


@markets_optional
def market_metrics(panel: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Return the `momentum` and `concentration` metrics in one table, computed from the same totals."""
    metrics = momentum(
        with_growth(concentration_with_totals(panel, by=by), by=by), by=by
    )
    growth_cols = (
        "total_subscribers",
        "active_actors",
        "qoq_growth",
        "yoy_growth",
        "qoq_acceleration",
    )
    return metrics.select(
        *by, "quarter", *growth_cols, "hhi", *[f"cr{n}" for n in RATIO_SIZES]
    )


@markets_optional
def concentration_trend(series: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Summarize a `concentration` series per market: first and last values, HHI rises and falls, high-HHI quarters."""
    falling_steps = F.count_if(F.col("step") < -HHI_TOLERANCE)
    endpoint_aggs = {"first": F.min_by, "last": F.max_by}
    return (
        series.withColumn("step", F.col("hhi") - row_lag("hhi", 1, by))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_quarters"),
            *[
                agg_fn(name, "quarter").alias(f"{name}_{suffix}")
                for name in ("hhi", "cr4")
                for suffix, agg_fn in endpoint_aggs.items()
            ],
            falling_steps.alias("falling_steps"),
            F.count_if(F.col("step") > HHI_TOLERANCE).alias("rising_steps"),
            ((falling_steps > 0) & (falling_steps == F.count("step"))).alias(
                "always_falling"
            ),
            F.count_if(highly_concentrated()).alias("high_quarters"),
        )
    )


@markets_optional
def hhi_contributions(
    panel: DataFrame,
    *,
    by: Keys = MARKET_KEYS,
    start: str = DEFAULT_ANCHORS.start,
    end: str = DEFAULT_ANCHORS.end,
) -> DataFrame:
    """Compute each actor's HHI contribution in ``start`` and ``end`` and its change, including entrants and exits."""
    filtered = filter_quarters(panel, [start, end]).filter(F.isnotnull("subscribers"))
    anchor_filters = {
        "start": F.col("quarter") == start,
        "end": F.col("quarter") == end,
    }
    squares = filtered.groupBy(*by, "actor").agg(
        *[
            sum_where(in_quarter, squared("subscribers")).alias(f"{anchor}_squares")
            for anchor, in_quarter in anchor_filters.items()
        ]
    )
    totals = (
        filtered.groupBy(*by)
        .agg(
            *[
                sum_where(in_quarter, "subscribers").alias(f"{anchor}_total")
                for anchor, in_quarter in anchor_filters.items()
            ]
        )
        .filter((F.col("start_total") != 0) & (F.col("end_total") != 0))
    )
    return (
        join_lookup(squares, totals, by)
        .select(
            *by,
            "actor",
            *[
                _hhi(f"{anchor}_squares", f"{anchor}_total").alias(f"hhi_{anchor}")
                for anchor in anchor_filters
            ],
        )
        .withColumn("hhi_delta", F.col("hhi_end") - F.col("hhi_start"))
    )
