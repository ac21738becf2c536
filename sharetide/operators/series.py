"""The per-actor summary of a panel from which coverage, features and cohorts are all derived.

The summary takes one scan of the panel. A job that needs several of those results should checkpoint it and call the
``..._from_series`` functions instead of the ones that take a panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetide.conventions import DEFAULT_ANCHORS, MARKET_KEYS, Anchors, Keys
from sharetide.functions.quarters import quarter_index, quarter_label
from sharetide.operators.groups import join_lookup
from sharetide.runtime import checkpoint


def subscribers_in_quarter(quarter: str) -> Column:
    """Build an aggregate for the subscribers in ``quarter``. Only meaningful if the group has one row for it."""
    return F.max(F.when(F.col("quarter") == quarter, F.col("subscribers")))


def count_rows_in_quarter(quarter: str) -> Column:
    """Build an aggregate that counts the rows in ``quarter``."""
    return F.count_if(F.col("quarter") == quarter)


def absent_quarters(required_quarters: Sequence[str]) -> Column:
    """Return the ``required_quarters`` missing from a market's ``quarters``, in ascending order."""
    return F.array_except(F.lit(sorted(required_quarters)), "quarters")


def market_calendars(panel: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Return each market's observed ``quarters`` in ascending order, and their count as ``market_quarters``."""
    return (
        panel.select(*by, "quarter")
        .distinct()
        .groupBy(*by)
        .agg(
            F.sort_array(F.collect_list("quarter")).alias("quarters"),
            F.count("*").alias("market_quarters"),
        )
    )


def quarter_bitmaps(panel: DataFrame, by: Keys, *extra_aggregates: Column) -> DataFrame:
    """Compute ``n_rows``, ``null_values`` and a bitmap of quarters (``seen``) per actor and 64-quarter ``span``.

    Counting set bits gives the distinct quarter count from about one shuffled row per actor, whereas
    ``count_distinct`` would shuffle the whole panel. Also supports streaming DataFrames.
    """
    return (
        panel.withColumn("quarter_index", quarter_index())
        .groupBy(*by, "actor", F.shiftright("quarter_index", 6).alias("span"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("subscribers")).alias("null_values"),
            F.bit_or(F.expr("shiftleft(1L, quarter_index & 63)")).alias("seen"),
            *extra_aggregates,
        )
    )


def explode_quarter_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Decode each row's ``span`` and ``seen`` bitmap into one row per ``quarter``."""
    return (
        bitmaps.withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.bit_get("seen", "_bit") == 1)
        .withColumn("_bit", F.shiftleft("span", 6) + F.col("_bit"))
        .withColumn("quarter", quarter_label("_bit"))
        .drop("span", "seen", "_bit")
    )


def actor_series(
    panel: DataFrame, *, by: Keys = MARKET_KEYS, anchors: Anchors = DEFAULT_ANCHORS
) -> DataFrame:
    """Return one summary row per market and actor, joined with its market's `market_calendars` columns.

    Includes ``n_rows``, ``null_values``, ``n_quarters`` (distinct), ``first_index``, ``last_index``, and each anchor
    quarter's row count and value, such as ``start_rows`` and ``start_value``. The panel is scanned once, eagerly.
    """
    anchor_quarters = {"base": anchors.base, "start": anchors.start, "end": anchors.end}
    actor_bitmaps = quarter_bitmaps(
        panel,
        by,
        F.min("quarter_index").alias("first_index"),
        F.max("quarter_index").alias("last_index"),
        *[
            count_rows_in_quarter(quarter).alias(f"{anchor}_rows")
            for anchor, quarter in anchor_quarters.items()
        ],
        *[
            subscribers_in_quarter(quarter).alias(f"{anchor}_value")
            for anchor, quarter in anchor_quarters.items()
        ],
    )
    actor_bitmaps = checkpoint(actor_bitmaps)
    series = actor_bitmaps.groupBy(*by, "actor").agg(
        *[
            F.sum(name).alias(name)
            for name in (
                "n_rows",
                "null_values",
                *[f"{anchor}_rows" for anchor in anchor_quarters],
            )
        ],
        F.sum(F.bit_count("seen")).alias("n_quarters"),
        F.min("first_index").alias("first_index"),
        *[
            F.max(name).alias(name)
            for name in (
                "last_index",
                *[f"{anchor}_value" for anchor in anchor_quarters],
            )
        ],
    )
    market_bitmaps = actor_bitmaps.groupBy(*by, "span").agg(
        F.bit_or("seen").alias("seen")
    )
    quarters = F.sort_array(F.collect_list("quarter")).alias("quarters")
    return join_lookup(
        series,
        explode_quarter_bitmaps(market_bitmaps)
        .groupBy(*by)
        .agg(quarters, F.count("*").alias("market_quarters")),
        by,
    )
