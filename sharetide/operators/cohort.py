"""Compare two quarters over the actors present in both.

A market's *cohort* is its actors with exactly one row, holding a non-null value, in each of the two quarters. Duplicate
keys are never merged, since the correct row is unknown: they exclude the actor, or raise an error with ``strict``.
If ``quarantine_dir`` is set, duplicate keys are written there as described in `sharetide.operators.quarantine`.
Shares are relative to the cohort, so they differ from the whole-market shares in `sharetide.operators.structure`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetide.conventions import DEFAULT_ANCHORS, MARKET_KEYS, DEFAULT_TOP_N, Keys
from sharetide.functions.arithmetic import change_direction, exact_product, sum_where
from sharetide.operators.groups import join_lookup, markets_optional, top_n_per_group
from sharetide.operators.quality import require_quarters, require_unique_keys
from sharetide.operators.quarantine import quarter_row_counts, aggregate_with_quarantine
from sharetide.operators.reshape import filter_quarters
from sharetide.operators.series import subscribers_in_quarter, count_rows_in_quarter


def compare_actors(
    panel: DataFrame,
    by: Keys,
    start: str,
    end: str,
    *,
    strict: bool = False,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Return one row per actor present in either quarter, with its row counts, sums, values and cohort membership."""
    filtered = filter_quarters(panel, [start, end])
    if strict:
        require_unique_keys(filtered, by=by)
        require_quarters(panel, [start, end], by=by)
    periods = {"start": start, "end": end}
    aggregates = [
        *[
            count_rows_in_quarter(quarter).alias(f"{period}_rows")
            for period, quarter in periods.items()
        ],
        *[
            subscribers_in_quarter(quarter).alias(f"{period}_value")
            for period, quarter in periods.items()
        ],
        *[
            sum_where(F.col("quarter") == quarter, "subscribers").alias(f"{period}_sum")
            for period, quarter in periods.items()
        ],
    ]
    actors = aggregate_with_quarantine(
        filtered.groupBy(*by, "actor"),
        aggregates,
        by,
        quarter_row_counts([start, end]),
        quarantine_dir,
    )
    return comparison_from_series(actors)


def comparison_from_series(series: DataFrame) -> DataFrame:
    """Add ``in_cohort`` and, for cohort members, ``net_adds`` from each actor's start and end row counts and values."""
    start_valid, end_valid = [
        (F.col(f"{period}_rows") == 1) & F.isnotnull(f"{period}_value")
        for period in ("start", "end")
    ]
    return series.withColumn("in_cohort", start_valid & end_valid).withColumn(
        "net_adds",
        F.when(F.col("in_cohort"), F.col("end_value") - F.col("start_value")),
    )


def cohort_members(actors: DataFrame, by: Keys) -> DataFrame:
    """Filter the output of `compare_actors` to cohort members."""
    return actors.filter("in_cohort").select(
        *by, "actor", "start_value", "end_value", "net_adds"
    )


def _has_both_quarters() -> Column:
    return (F.max("start_rows") > 0) & (F.max("end_rows") > 0)


def cohort_totals(actors: DataFrame, by: Keys) -> DataFrame:
    """Return the cohort size and totals for each market with rows in both quarters, even if its cohort is empty."""
    return (
        actors.groupBy(*by)
        .agg(
            F.count_if("in_cohort").alias("cohort_size"),
            sum_where(F.col("in_cohort"), "start_value").alias("start_total"),
            sum_where(F.col("in_cohort"), "end_value").alias("end_total"),
            _has_both_quarters().alias("_comparable"),
        )
        .filter("_comparable")
        .drop("_comparable")
    )


def cohort_shares() -> dict[str, Column]:
    """Build the start share, end share and delta columns from ``start_value``, ``end_value`` and the cohort totals."""
    start = F.try_divide("start_value", "start_total")
    end = F.try_divide("end_value", "end_total")
    return {"share_start": start, "share_end": end, "share_delta": end - start}


def cohort(
    panel: DataFrame,
    *,
    by: Keys = MARKET_KEYS,
    start: str = DEFAULT_ANCHORS.start,
    end: str = DEFAULT_ANCHORS.end,
    strict: bool = False,
) -> DataFrame:
    """Return each cohort member's start value, end value and net adds."""
    return cohort_members(compare_actors(panel, by, start, end, strict=strict), by)


@markets_optional
def two_period_cohort(
    panel: DataFrame,
    *,
    by: Keys = MARKET_KEYS,
    start: str = DEFAULT_ANCHORS.start,
    end: str = DEFAULT_ANCHORS.end,
    strict: bool = False,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Return the `cohort` with each actor's share of the cohort total in both quarters."""
    actors = compare_actors(
        panel, by, start, end, strict=strict, quarantine_dir=quarantine_dir
    )
    return (
        join_lookup(cohort_members(actors, by), cohort_totals(actors, by), by)
        .withColumns(cohort_shares())
        .drop("cohort_size", "start_total", "end_total")
    )


@markets_optional
def gainers_decliners(members: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Count the gainers, decliners and unchanged actors of a `cohort`, and sum gross gains, losses and net adds."""
    change = F.col("net_adds")
    return members.groupBy(*by).agg(
        F.count_if(change > 0).alias("gainers"),
        F.count_if(change < 0).alias("decliners"),
        F.count_if(change == 0).alias("unchanged"),
        sum_where(change > 0, change).alias("gains"),
        sum_where(change < 0, change).alias("losses"),
        F.sum(change).alias("net_adds"),
    )


def top_gainers_by_market(
    changes: DataFrame, *, by: Keys = MARKET_KEYS, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top`` rows per market by positive ``net_adds``, with their rank. Ties are broken by actor name."""
    return top_n_per_group(
        changes.filter(F.col("net_adds") > 0), by, [F.desc("net_adds"), "actor"], top
    )


def top_gainers(members: DataFrame, *, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the actors of a `cohort` that added the most subscribers across all markets."""
    totals = members.groupBy("actor").agg(
        F.sum("net_adds").alias("net_adds"), F.count("*").alias("n_markets")
    )
    top_actors = (
        totals.filter(F.col("net_adds") > 0)
        .orderBy(F.desc("net_adds"), "actor")
        .limit(top)
    )
    ranking = F.sort_array(
        F.collect_list(F.struct(-F.col("net_adds"), *totals.columns))
    )
    return (
        top_actors.agg(ranking.alias("ranking"))
        .select(F.posexplode("ranking").alias("place", "gainer"))
        .select(
            (F.col("place") + 1).cast("long").alias("position"),
            *[f"gainer.{name}" for name in totals.columns],
        )
    )


@markets_optional
def volume_vs_share(
    panel: DataFrame,
    *,
    by: Keys = MARKET_KEYS,
    start: str = DEFAULT_ANCHORS.start,
    end: str = DEFAULT_ANCHORS.end,
) -> DataFrame:
    """Cross-tabulate actors by direction of volume change and share change, in markets with positive cohort totals.

    Shares are compared as exact fractions, so rounding never makes an unchanged share look like a change.
    """
    actors = compare_actors(panel, by, start, end)
    totals = cohort_totals(actors, by).filter(
        (F.col("start_total") > 0) & (F.col("end_total") > 0)
    )
    directions = {
        "volume_move": change_direction(F.col("end_value"), F.col("start_value")),
        "share_move": change_direction(
            exact_product("end_value", "start_total"),
            exact_product("start_value", "end_total"),
        ),
    }
    return (
        join_lookup(cohort_members(actors, by), totals, by)
        .withColumns(directions)
        .groupBy(*by, *directions, "start_total", "end_total")
        .agg(
            F.count("*").alias("n_actors"),
            *[F.sum(c).alias(c) for c in ("net_adds", "start_value", "end_value")],
        )
        .withColumns(cohort_shares())
        .select(*by, *directions, "n_actors", "net_adds", "share_delta")
    )


@markets_optional
def market_bridge(
    panel: DataFrame,
    *,
    by: Keys = MARKET_KEYS,
    start: str = DEFAULT_ANCHORS.start,
    end: str = DEFAULT_ANCHORS.end,
) -> DataFrame:
    """Reconcile the cohort's change with the whole market's, accounting for entrants, leavers and duplicate keys."""
    category = (
        F.when(F.greatest("start_rows", "end_rows") > 1, "unresolved")
        .when(F.col("in_cohort"), "cohort_change")
        .when(F.isnotnull("end_value"), "entrants")
        .otherwise("leavers")
    )
    change = F.col("end_sum") - F.col("start_sum")
    categories = ("cohort_change", "entrants", "leavers", "unresolved")
    return (
        compare_actors(panel, by, start, end)
        .groupBy(*by)
        .agg(
            F.sum("start_sum").alias("start_total"),
            *[sum_where(category == name, change).alias(name) for name in categories],
            F.sum("end_sum").alias("end_total"),
            _has_both_quarters().alias("_comparable"),
        )
        .filter("_comparable")
        .drop("_comparable")
    )
