"""Reshape a panel: filter by quarter, aggregate to one row per key, balance it, or pivot to one column per quarter."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetide.conventions import MARKET_KEYS, Keys
from sharetide.functions.quarters import QUARTERS_PER_YEAR
from sharetide.operators.groups import (
    join_lookup_salted,
    repartition_for_grouping,
    markets_optional,
)
from sharetide.operators.quality import actor_coverage, require_unique_keys
from sharetide.operators.quarantine import quarter_row_counts, aggregate_with_quarantine
from sharetide.operators.series import subscribers_in_quarter, count_rows_in_quarter
from sharetide.runtime import stored

_QUARTERS = range(1, QUARTERS_PER_YEAR + 1)


def filter_quarters(panel: DataFrame, quarters: Sequence[str]) -> DataFrame:
    """Filter the panel to ``quarters``. The predicate is pushed down to the scan."""
    return panel.filter(F.col("quarter").isin(*quarters))


def _aggregate_actor_years(
    panel: DataFrame, by: Keys, quarantine_dir: str | None
) -> DataFrame:
    """Aggregate by actor and ``year``, with each quarter's row count and sum as ``copies1``, ``total1`` and so on.

    This combines duplicates just as grouping by the full key would, but shuffles one fourth as many rows.
    """
    in_quarter = {n: F.col("quarter").endswith(str(n)) for n in _QUARTERS}
    grouped = panel.groupBy(
        *by, "actor", F.substring_index("quarter", "Q", 1).alias("year")
    )
    aggregates = [
        *[F.count_if(in_quarter[n]).alias(f"copies{n}") for n in _QUARTERS],
        *[
            F.sum(F.when(in_quarter[n], F.col("subscribers"))).alias(f"total{n}")
            for n in _QUARTERS
        ],
    ]
    quarters = [(F.concat("year", F.lit(f"Q{n}")), in_quarter[n]) for n in _QUARTERS]
    return aggregate_with_quarantine(grouped, aggregates, by, quarters, quarantine_dir)


def _unpivot_quarters(
    actor_years: DataFrame, by: Keys, build_columns: Callable[[int], dict[str, Column]]
) -> DataFrame:
    """Unpivot `_aggregate_actor_years` to one row per key, with ``copies`` and ``build_columns(quarter_number)``."""
    quarter_fields = [
        {"_n": F.lit(f"Q{n}"), "copies": F.col(f"copies{n}"), **build_columns(n)}
        for n in _QUARTERS
    ]
    structs = F.array(
        *[
            F.struct(*[value.alias(name) for name, value in fields.items()])
            for fields in quarter_fields
        ]
    )
    return (
        actor_years.select(*by, "actor", "year", F.inline(structs))
        .filter(F.col("copies") > 0)
        .select(
            *by,
            "actor",
            F.concat("year", "_n").alias("quarter"),
            *list(quarter_fields[0])[1:],
        )
    )


def quarantine_duplicate_keys(
    panel: DataFrame, by: Keys, quarantine_dir: str
) -> DataFrame:
    """Quarantine all duplicate keys and return the panel with each replaced by two rows with null ``subscribers``."""
    key_totals = _unpivot_quarters(
        _aggregate_actor_years(panel, by, quarantine_dir),
        by,
        lambda n: {"total": F.col(f"total{n}")},
    )
    values = F.when(F.col("copies") == 1, F.array("total")).otherwise(
        F.array(F.lit(None), F.lit(None))
    )
    return key_totals.select(
        *by, "actor", "quarter", F.explode(values).alias("subscribers")
    )


def values_with_history(
    panel: DataFrame, *, by: Keys = MARKET_KEYS, quarantine_dir: str | None = None
) -> DataFrame:
    """Return one row per key, with lagged values from the actor's time series.

    ``subscribers`` is null unless the key has exactly one row, and ``key_total`` sums all its rows. ``gap`` counts
    the calendar quarters since the actor's previous observation, whose value is ``previous_figure``. ``year_ago`` is
    the value four quarters earlier, and ``is_last`` marks the end of the series.
    """
    year = F.col("year").cast("int")
    actor_window = Window.partitionBy(*by, "actor").orderBy(year)
    has_rows = {n: F.col(f"copies{n}") > 0 for n in _QUARTERS}
    subscribers = {
        n: F.when(F.col(f"copies{n}") == 1, F.col(f"total{n}")) for n in _QUARTERS
    }
    quarter_numbers = {n: F.lit(n) for n in _QUARTERS}

    def get_latest(
        values: dict[int, Column], max_quarter: int, default: Column | None = None
    ) -> Column:
        return reduce(
            lambda acc, n: F.when(has_rows[n], values[n]).otherwise(acc),
            _QUARTERS[:max_quarter],
            default,
        )

    def lag_by_actor(value: Column) -> Column:
        return F.lag(value).over(actor_window)

    actor_years = _aggregate_actor_years(panel, by, quarantine_dir).withColumns(
        {
            "_years_since": year - lag_by_actor(year),
            "_prior_number": lag_by_actor(
                get_latest(quarter_numbers, QUARTERS_PER_YEAR)
            ),
            "_prior_figure": lag_by_actor(get_latest(subscribers, QUARTERS_PER_YEAR)),
            **{f"_prior{n}": lag_by_actor(subscribers[n]) for n in _QUARTERS},
            "_is_last_year": F.lead(year).over(actor_window).isNull(),
        }
    )
    prior_quarter_offset = F.col("_prior_number") - QUARTERS_PER_YEAR * F.col(
        "_years_since"
    )

    def build_columns(n: int) -> dict[str, Column]:
        return {
            "subscribers": subscribers[n],
            "key_total": F.col(f"total{n}"),
            "gap": n - get_latest(quarter_numbers, n - 1, prior_quarter_offset),
            "previous_figure": get_latest(subscribers, n - 1, F.col("_prior_figure")),
            "year_ago": F.when(F.col("_years_since") == 1, F.col(f"_prior{n}")),
            "is_last": F.col("_is_last_year")
            & (get_latest(quarter_numbers, QUARTERS_PER_YEAR) == n),
        }

    return _unpivot_quarters(actor_years, by, build_columns)


@markets_optional
def balanced_panel(panel: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Filter the panel to actors whose row count equals their market's quarter count."""
    full_actors = (
        actor_coverage(panel, by=by)
        .filter(F.col("coverage") == "full")
        .select(*by, "actor")
    )
    return join_lookup_salted(panel, full_actors, [*by, "actor"], "semi")


@markets_optional
def panel_pivot(
    panel: DataFrame,
    quarters: Sequence[str],
    *,
    by: Keys = MARKET_KEYS,
    strict: bool = False,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Pivot to one row per actor, with a column such as ``subs_2021q3`` for each of ``quarters``.

    Duplicate keys are never merged: the affected actor is dropped, or the call raises if ``strict`` is set. They are
    written to ``quarantine_dir``, if given. The panel is scanned once, eagerly.
    """
    actor_keys = [*by, "actor"]
    filtered = stored(
        filter_quarters(panel, quarters).select(*actor_keys, "quarter", "subscribers")
    )
    if strict:
        require_unique_keys(filtered, by=by)
    aggregates = [
        *[
            subscribers_in_quarter(quarter).alias(f"subs_{quarter.lower()}")
            for quarter in quarters
        ],
        F.array_max(
            F.array(*[count_rows_in_quarter(quarter) for quarter in quarters])
        ).alias("_most_copies"),
    ]
    pivoted = aggregate_with_quarantine(
        repartition_for_grouping(filtered, actor_keys).groupBy(*actor_keys),
        aggregates,
        by,
        quarter_row_counts(quarters),
        quarantine_dir,
    )
    return pivoted.filter(F.col("_most_copies") == 1).drop("_most_copies")
