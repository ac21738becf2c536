"""Growth metrics for markets and actors over time.

All windows in this module run over data already aggregated to one row per quarter, so window partition size is bounded
by the number of quarters, regardless of how many actors or duplicate rows a market has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetide.conventions import MARKET_KEYS, Keys
from sharetide.functions.arithmetic import growth, sum_where
from sharetide.functions.quarters import (
    QUARTERS_PER_YEAR,
    calendar_lag,
    quarter_index,
    row_lag,
)
from sharetide.operators.groups import markets_optional
from sharetide.operators.reshape import values_with_history

GROWTH_TOLERANCE = 1e-9


def period_totals(panel: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Return total subscribers and the row count per market and quarter. Also supports streaming DataFrames."""
    return panel.groupBy(*by, "quarter").agg(
        F.sum("subscribers").alias("total_subscribers"),
        F.count("*").alias("active_actors"),
    )


def with_growth(totals: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Add QoQ and YoY growth using lags of one and four rows. Quarters missing from a market are skipped, not filled."""
    total_col = "total_subscribers"
    return totals.withColumns(
        {
            "qoq_growth": growth(total_col, row_lag(total_col, 1, by)),
            "yoy_growth": growth(total_col, row_lag(total_col, QUARTERS_PER_YEAR, by)),
        }
    )


@markets_optional
def market_summary(panel: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Return total subscribers, active actors, and QoQ and YoY growth per market and quarter."""
    return with_growth(period_totals(panel, by=by), by=by)


@markets_optional
def momentum(summary: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Add the change in QoQ growth to a `market_summary`. Negative values indicate deceleration."""
    return summary.withColumn(
        "qoq_acceleration", F.col("qoq_growth") - row_lag("qoq_growth", 1, by)
    )


def with_yoy_change(summary: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Add the change in YoY growth since the previous row to a `market_summary`."""
    return summary.withColumn(
        "yoy_change", F.col("yoy_growth") - row_lag("yoy_growth", 1, by)
    )


@markets_optional
def market_overview(summary: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Return the market chart data: totals, YoY growth, and a flag on the quarter with the largest drop in YoY growth.

    Ties go to the earliest quarter. The sign isn't checked, so an accelerating market also has a flagged quarter.
    """
    yoy_change_window = Window.partitionBy(*by).orderBy(
        F.asc_nulls_last("yoy_change"), "quarter"
    )
    is_steepest = F.isnotnull("yoy_change") & (
        F.row_number().over(yoy_change_window) == 1
    )
    return with_yoy_change(summary, by=by).select(
        *by,
        "quarter",
        "total_subscribers",
        "yoy_growth",
        "yoy_change",
        is_steepest.alias("is_steepest"),
    )


@markets_optional
def steepest_deceleration(summary: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Return the quarter flagged by `market_overview`. Markets with fewer than six quarters produce no row."""
    return (
        market_overview(summary, by=by)
        .filter("is_steepest")
        .select(*by, "quarter", "yoy_growth", "yoy_change")
    )


@markets_optional
def slowdown_streaks(summary: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Return each streak of quarters with declining YoY growth, with the growth before the streak and at its end."""
    is_slowing = F.coalesce(
        F.col("_before") - F.col("yoy_growth") > GROWTH_TOLERANCE, F.lit(False)
    )
    streak_id = F.count_if(~is_slowing).over(Window.partitionBy(*by).orderBy("quarter"))
    return (
        summary.withColumn("_before", row_lag("yoy_growth", 1, by))
        .withColumn("_streak", streak_id)
        .filter(is_slowing)
        .groupBy(*by, "_streak")
        .agg(
            F.min("quarter").alias("first_quarter"),
            F.max("quarter").alias("last_quarter"),
            F.count("*").alias("n_quarters"),
            F.min_by("_before", "quarter").alias("yoy_before"),
            F.max_by("yoy_growth", "quarter").alias("yoy_after"),
        )
        .drop("_streak")
    )


@markets_optional
def actor_growth(
    panel: DataFrame, *, by: Keys = MARKET_KEYS, quarantine_dir: str | None = None
) -> DataFrame:
    """Return net adds and growth per actor and quarter. Duplicate keys count as missing, and gaps are never filled."""
    prev_quarter_value = F.when(F.col("gap") == 1, F.col("previous_figure"))
    return (
        values_with_history(panel, by=by, quarantine_dir=quarantine_dir)
        .filter(F.isnotnull("subscribers"))
        .select(
            *by,
            "actor",
            "quarter",
            "subscribers",
            (F.col("subscribers") - prev_quarter_value).alias("net_adds"),
            growth("subscribers", prev_quarter_value).alias("qoq_growth"),
            growth("subscribers", "year_ago").alias("yoy_growth"),
        )
    )


@markets_optional
def unit_errors(
    panel: DataFrame, *, by: Keys = MARKET_KEYS, factor: float = 100.0
) -> DataFrame:
    """Detect values likely reported in the wrong unit. A single one can distort a market's growth and shares.

    A value is flagged if it is at least ``factor`` times above or below the ``typical`` (median) value of its series
    and lies in a run of quarters delimited by jumps of that size. A multi-quarter run at either end of the series is
    treated as a level shift. Only positive values with unique keys are considered, and a series needs at least three.
    ``power_of_ten`` is the error rounded to the nearest order of magnitude.
    """

    def differs_by_factor(other: Column) -> Column:
        return F.greatest("subscribers", other) >= factor * F.least(
            "subscribers", other
        )

    series_window = Window.partitionBy(*by, "actor")
    ordered_window = series_window.orderBy("quarter")
    is_single_row_run = F.count("*").over(Window.partitionBy(*by, "actor", "_run")) == 1
    is_transient = is_single_row_run | F.col("_run").between(
        1, F.max("_run").over(series_window) - 1
    )
    spans_factor = F.max("subscribers").over(series_window) >= factor * F.min(
        "subscribers"
    ).over(series_window)
    return (
        values_with_history(panel, by=by)
        .filter(F.col("subscribers") > 0)
        .withColumn(
            "_is_candidate", spans_factor & (F.count("*").over(series_window) >= 3)
        )
        .filter("_is_candidate")
        .withColumn(
            "_jumps", differs_by_factor(F.lag("subscribers").over(ordered_window))
        )
        .withColumn("_run", F.count_if("_jumps").over(ordered_window))
        .withColumns(
            {
                "typical": F.median("subscribers").over(series_window),
                "_passes": is_transient,
            }
        )
        .filter(differs_by_factor(F.col("typical")) & F.col("_passes"))
        .select(*by, "actor", "quarter", "subscribers", "typical")
        .withColumn(
            "power_of_ten",
            F.round(F.log10(F.col("subscribers") / F.col("typical"))).cast("int"),
        )
    )


@markets_optional
def like_for_like_growth(panel: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Return YoY growth for each market and for its actors present in both years, which excludes launches and exits."""
    in_cohort = F.isnotnull("subscribers") & F.isnotnull("year_ago")
    quarterly_totals = (
        values_with_history(panel, by=by)
        .groupBy(*by, "quarter")
        .agg(
            F.sum("key_total").alias("total"),
            F.count_if(in_cohort).alias("cohort_actors"),
            sum_where(in_cohort, "year_ago").alias("cohort_before"),
            sum_where(in_cohort, "subscribers").alias("cohort_now"),
        )
    )
    prior_year_cols = {
        f"_{name}_before": calendar_lag(name, QUARTERS_PER_YEAR, by)
        for name in ("quarter", "total")
    }
    return (
        quarterly_totals.withColumns(prior_year_cols)
        .filter(F.isnotnull("_quarter_before"))
        .select(
            *by,
            "quarter",
            growth("total", "_total_before").alias("market_growth"),
            "cohort_actors",
            "cohort_before",
            "cohort_now",
            growth("cohort_now", "cohort_before").alias("cohort_growth"),
        )
    )


@markets_optional
def entries_exits(panel: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Count the actors that launch, return, pause or exit per market and quarter, excluding a market's first quarter."""
    quarterly_counts = (
        values_with_history(panel, by=by)
        .groupBy(*by, "quarter", "gap")
        .agg(F.count("*").alias("actors"), F.count_if("is_last").alias("final"))
        .groupBy(*by, "quarter")
        .agg(
            F.sum("actors").alias("n_actors"),
            sum_where(F.isnull("gap"), "actors").alias("launched"),
            F.sum("final").alias("final"),
            (quarter_index() - F.min("gap")).alias("latest_sighting"),
            F.min_by("actors", "gap").alias("seen_then"),
        )
    )
    previous = F.col("previous")
    n_retained = F.when(
        F.col("latest_sighting") == previous["index"], F.col("seen_then")
    ).otherwise(0)
    return (
        quarterly_counts.withColumn(
            "previous",
            row_lag(
                F.struct(quarter_index().alias("index"), "n_actors", "final"), 1, by
            ),
        )
        .filter(previous.isNotNull())
        .select(
            *by,
            "quarter",
            "n_actors",
            "launched",
            (F.col("n_actors") - F.col("launched") - n_retained).alias("returned"),
            (previous["n_actors"] - previous["final"] - n_retained).alias("paused"),
            previous["final"].alias("exited"),
        )
    )
