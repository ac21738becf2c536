"""Ledgers that attribute a market's volume and share changes to actors, and the chart data derived from them.

A ledger lists selected actors and ends with a residual row for the rest, so that it sums to its cohort's change. The
``position`` column defines row order. The residual is flagged by ``is_residual``, because a real actor may share its name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetide.conventions import (
    DEFAULT_ANCHORS,
    MARKET_KEYS,
    RESIDUAL_NAME,
    DEFAULT_TOP_N,
    Keys,
)
from sharetide.functions.arithmetic import zero_if_null
from sharetide.functions.quarters import quarter_index, row_lag
from sharetide.operators.cohort import (
    cohort_members,
    cohort_shares,
    cohort_totals,
    compare_actors,
    top_gainers_by_market,
)
from sharetide.operators.groups import (
    join_lookup,
    markets_optional,
    number_rows,
    top_n_per_group,
)
from sharetide.operators.reshape import values_with_history, filter_quarters
from sharetide.runtime import checkpoint

LEVEL_COLUMNS = ("level_start", "level_end")


def select_ledger_movers(
    changes: DataFrame, *, by: Keys = MARKET_KEYS, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Select the actors listed in a net-adds ledger: the ``top`` gainers and every decliner."""
    changes = changes.select(*by, "actor", "net_adds")
    return (
        top_gainers_by_market(changes, by=by, top=top)
        .drop("position")
        .unionByName(changes.filter(F.col("net_adds") < 0))
    )


def _ledger_with_levels(
    changes: DataFrame, totals: DataFrame, keys: Keys, top: int, sized_by: DataFrame
) -> DataFrame:
    """Build ordered ledgers with running totals. ``totals`` must hold the cohort's total change for every ledger.

    The residual row starts as that total, and the running total of the listed rows is then subtracted from it.
    Decliners are not capped, so a ledger can be as large as its market; ``sized_by`` identifies those that may be large.
    """
    movers = select_ledger_movers(changes, by=keys, top=top).withColumn(
        "is_residual", F.lit(False)
    )
    residuals = totals.withColumns(
        {"actor": F.lit(RESIDUAL_NAME), "is_residual": F.lit(True)}
    )
    order_by = ["is_residual", F.desc("net_adds"), "actor"]
    numbered_df = number_rows(
        movers.unionByName(residuals),
        keys,
        order_by,
        accumulate="net_adds",
        sized_by=sized_by,
    )
    level_start = F.col("running_total") - F.col("net_adds")
    level_end = F.when(F.col("is_residual"), F.col("net_adds")).otherwise(
        F.col("running_total")
    )
    return numbered_df.select(
        *keys,
        "position",
        "actor",
        (level_end - level_start).alias("net_adds"),
        "is_residual",
        level_start.alias("level_start"),
        level_end.alias("level_end"),
    )


@markets_optional
def waterfall_steps(
    panel: DataFrame,
    *,
    by: Keys = MARKET_KEYS,
    start: str = DEFAULT_ANCHORS.start,
    end: str = DEFAULT_ANCHORS.end,
    top: int = DEFAULT_TOP_N,
    strict: bool = False,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Return the `net_adds` ledger with the start and end level of each bar in a waterfall chart."""
    actors = compare_actors(
        panel, by, start, end, strict=strict, quarantine_dir=quarantine_dir
    )
    return waterfall_from_actors(
        actors,
        by,
        top,
        sized_by=actors if quarantine_dir else filter_quarters(panel, [end]),
    )


def waterfall_from_actors(
    actors: DataFrame, by: Keys, top: int, *, sized_by: DataFrame
) -> DataFrame:
    """Compute `waterfall_steps` from `compare_actors` output. ``sized_by`` needs at least one row per cohort actor."""
    totals = cohort_totals(actors, by).select(
        *by, (F.col("end_total") - F.col("start_total")).alias("net_adds")
    )
    return _ledger_with_levels(cohort_members(actors, by), totals, by, top, sized_by)


@markets_optional
def net_adds(
    panel: DataFrame,
    *,
    by: Keys = MARKET_KEYS,
    start: str = DEFAULT_ANCHORS.start,
    end: str = DEFAULT_ANCHORS.end,
    top: int = DEFAULT_TOP_N,
    strict: bool = False,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Attribute each cohort's change to its ``top`` gainers, every decliner and a residual of the unlisted gains.

    Actors are ranked by net adds descending, then by name. ``strict`` raises on a duplicate key in either quarter, or
    on a market missing one of them. Duplicate keys and their values are written to ``quarantine_dir``, if given.
    """
    steps = waterfall_steps(
        panel,
        by=by,
        start=start,
        end=end,
        top=top,
        strict=strict,
        quarantine_dir=quarantine_dir,
    )
    return steps.drop(*LEVEL_COLUMNS)


@markets_optional
def rolling_net_adds(
    panel: DataFrame,
    *,
    by: Keys = MARKET_KEYS,
    top: int = DEFAULT_TOP_N,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Build a `net_adds` ledger for each quarter relative to ``start_quarter``, the market's previous quarter with rows."""
    period_keys = [*by, "quarter"]
    ledger_keys = [*by, "quarter", "start_quarter"]
    history_df = values_with_history(panel, by=by, quarantine_dir=quarantine_dir)
    periods = (history_df if quarantine_dir else panel).select(*period_keys).distinct()
    quarter_pairs = periods.withColumn("start_quarter", row_lag("quarter", 1, by))
    history_df = join_lookup(
        history_df, quarter_pairs.filter(F.isnotnull("start_quarter")), period_keys
    )
    previous_is_start_quarter = F.col("gap") == quarter_index() - quarter_index(
        "start_quarter"
    )
    change = F.when(
        previous_is_start_quarter, F.col("subscribers") - F.col("previous_figure")
    )
    changes = checkpoint(
        history_df.select(*ledger_keys, "actor", change.alias("net_adds"))
    )
    totals = changes.groupBy(*ledger_keys).agg(
        zero_if_null(F.sum("net_adds")).alias("net_adds")
    )
    return _ledger_with_levels(changes, totals, ledger_keys, top, changes).select(
        *period_keys, "position", "start_quarter", "actor", "net_adds", "is_residual"
    )


@markets_optional
def extreme_movers(movers: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Return each market's highest and lowest net adds from `select_ledger_movers` output, breaking ties by name.

    The sign isn't checked: without decliners, the ``largest_loss`` is the smallest listed gain.
    """

    def select_extreme(name: str, sign: int) -> Column:
        row = F.struct(F.lit(name).alias("mover"), "actor", "net_adds")
        return F.min_by(row, F.struct(sign * F.col("net_adds"), "actor"))

    extremes = movers.groupBy(*by).agg(
        F.array(
            select_extreme("largest_gain", -1), select_extreme("largest_loss", 1)
        ).alias("movers")
    )
    return extremes.select(*by, F.inline("movers"))


def _largest_actors(actors: DataFrame, by: Keys, top: int) -> DataFrame:
    return top_n_per_group(
        cohort_members(actors, by), by, [F.desc("end_value"), "actor"], top
    )


@markets_optional
def share_shift(
    panel: DataFrame,
    *,
    by: Keys = MARKET_KEYS,
    start: str = DEFAULT_ANCHORS.start,
    end: str = DEFAULT_ANCHORS.end,
    top: int = DEFAULT_TOP_N,
    strict: bool = False,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Compute cohort shares for the ``top`` largest actors in ``end`` (ties broken by name) and a residual for the rest.

    The residual's three share columns are zero if no actors remain. See `net_adds` for ``strict`` and ``quarantine_dir``.
    """
    actors = compare_actors(
        panel, by, start, end, strict=strict, quarantine_dir=quarantine_dir
    )
    return share_shift_from_actors(actors, by, top)


def share_shift_from_actors(actors: DataFrame, by: Keys, top: int) -> DataFrame:
    """Compute `share_shift` from `compare_actors` output."""
    top_actors = (
        _largest_actors(actors, by, top)
        .groupBy(*by)
        .agg(
            F.collect_list(
                F.struct("position", "actor", "start_value", "end_value")
            ).alias("listed"),
            F.count("*").alias("n_listed"),
            F.sum("start_value").alias("start_listed"),
            F.sum("end_value").alias("end_listed"),
        )
    )
    markets = cohort_totals(actors, by).join(top_actors, list(by), "left")
    markets = markets.fillna(0, ["n_listed", "start_listed", "end_listed"])
    residual = F.struct(
        (F.col("n_listed") + 1).alias("position"),
        F.lit(RESIDUAL_NAME).alias("actor"),
        (F.col("start_total") - F.col("start_listed")).alias("start_value"),
        (F.col("end_total") - F.col("end_listed")).alias("end_value"),
    )
    is_residual = F.col("position") > F.col("n_listed")
    is_empty_residual = F.col("position") > F.col("cohort_size")
    return markets.select(
        "*", F.inline(F.concat(F.coalesce("listed", F.array()), F.array(residual)))
    ).select(
        *by,
        "position",
        "actor",
        *[
            F.when(is_empty_residual, 0.0).otherwise(share).alias(name)
            for name, share in cohort_shares().items()
        ],
        is_residual.alias("is_residual"),
    )


@markets_optional
def share_tiles(
    panel: DataFrame,
    *,
    by: Keys = MARKET_KEYS,
    start: str = DEFAULT_ANCHORS.start,
    end: str = DEFAULT_ANCHORS.end,
    top: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Compute treemap tiles for the actors listed by `share_shift`, with areas that sum to 1 in each market."""
    actors = compare_actors(panel, by, start, end)
    listed_total = F.sum("end_value").over(Window.partitionBy(*by))
    return (
        _largest_actors(actors, by, top)
        .join(cohort_totals(actors, by), list(by))
        .withColumns(cohort_shares())
        .select(
            *by,
            "actor",
            "share_end",
            "share_delta",
            F.try_divide("end_value", listed_total).alias("tile_area"),
        )
    )


def tiles_from_ledger(share_shift_df: DataFrame, by: Keys) -> DataFrame:
    """Compute `share_tiles` from stored `share_shift` output. Markets with null shares get null areas."""
    area = F.try_divide("share_end", F.sum("share_end").over(Window.partitionBy(*by)))
    return share_shift_df.filter(~F.col("is_residual")).select(
        *by, "actor", "share_end", "share_delta", area.alias("tile_area")
    )
