"""Quarantine duplicate keys and their value statistics during an aggregation, without an extra scan of the panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from sharetide.conventions import SINGLE_MARKET_KEY, Keys
from sharetide.runtime import checkpoint
from sharetide.sources.store import publishing

_STATS_COLUMNS = ("copies", "null_values", "min_subscribers", "max_subscribers")


def aggregate_with_quarantine(
    grouped: GroupedData,
    aggregates: Sequence[Column],
    by: Keys,
    quarters: Sequence[tuple[Column, Column]],
    quarantine_dir: str | None,
) -> DataFrame:
    """Aggregate a panel grouped by market and actor, and publish ``repeated_keys`` under ``quarantine_dir`` if set.

    ``quarters`` holds a (label, row predicate) pair for each quarter a group covers. The published table has each
    duplicate key's row count (``copies``), null count, and minimum and maximum value. A rerun overwrites it.
    """
    if quarantine_dir is None:
        return grouped.agg(*aggregates)
    stats, quarter_structs = {}, []
    for i, (label, in_quarter) in enumerate(quarters):
        subscribers = F.when(in_quarter, F.col("subscribers"))
        exprs = (
            F.count_if(in_quarter),
            F.count_if(in_quarter) - F.count(subscribers),
            F.min(subscribers),
            F.max(subscribers),
        )
        stats |= {
            f"_{name}{i}": expr
            for name, expr in zip(_STATS_COLUMNS, exprs, strict=True)
        }
        quarter_structs.append(
            F.struct(
                label.alias("quarter"),
                *[F.col(f"_{name}{i}").alias(name) for name in _STATS_COLUMNS],
            )
        )
    has_duplicates = (
        F.array_max(F.array(*[f"_copies{i}" for i in range(len(quarters))])) > 1
    )
    aggregated = grouped.agg(
        *aggregates, *[expr.alias(name) for name, expr in stats.items()]
    )
    result = checkpoint(
        aggregated.withColumn(
            "_repeats", F.when(has_duplicates, F.array(*quarter_structs))
        ).drop(*stats)
    )
    with publishing(result.sparkSession, quarantine_dir) as run:
        duplicates = result.select(*by, "actor", F.inline("_repeats")).filter(
            F.col("copies") > 1
        )
        run.write("repeated_keys", duplicates.drop(SINGLE_MARKET_KEY))
    return result.drop("_repeats")


def quarter_row_counts(quarters: Sequence[str]) -> list[tuple[Column, Column]]:
    """Build a (label, row predicate) pair per distinct quarter, for `aggregate_with_quarantine`."""
    return [
        (F.lit(quarter), F.col("quarter") == quarter)
        for quarter in dict.fromkeys(quarters)
    ]
