"""Data quality checks for a panel: duplicate keys, coverage, missing quarters and actor name variants.

The checks report issues without modifying data. The ``require_`` functions implement the analyses' ``strict`` mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetide.conventions import (
    DEFAULT_ANCHORS,
    MARKET_KEYS,
    Anchors,
    DataQualityError,
    Keys,
)
from sharetide.functions.names import with_normalized_name
from sharetide.functions.quarters import quarter_index, quarter_label
from sharetide.operators.groups import (
    join_lookup,
    repartition_for_grouping,
    markets_optional,
    materialize_lookup,
)
from sharetide.operators.series import absent_quarters, actor_series, market_calendars
from sharetide.runtime import checkpoint

MIN_ACTORS_TO_CLUSTER = 3
_MAX_ERROR_EXAMPLES = 5


def _coverage_status() -> Column:
    row_count_diff = F.col("n_rows") - F.col("market_quarters")
    return (
        F.when(row_count_diff == 0, "full")
        .when(row_count_diff < 0, "partial")
        .otherwise("over")
    )


def has_gaps_masked_by_duplicates() -> Column:
    """Flag `actor_series` rows that appear fully observed only because duplicates offset missing quarters."""
    return (_coverage_status() == "full") & (F.col("n_quarters") < F.col("n_rows"))


@markets_optional
def actor_coverage(panel: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Classify each actor as ``full``, ``partial`` or ``over`` by row count, and flag gaps masked by duplicates."""
    return coverage_from_series(actor_series(panel, by=by), by)


def coverage_from_series(series: DataFrame, by: Keys) -> DataFrame:
    """Compute `actor_coverage` from an `actor_series` result."""
    hidden_gap = (_coverage_status() != "partial") & (
        F.col("n_quarters") < F.col("market_quarters")
    )
    return series.select(
        *by,
        "actor",
        "n_rows",
        "n_quarters",
        "market_quarters",
        _coverage_status().alias("coverage"),
        hidden_gap.alias("hidden_gap"),
    )


@markets_optional
def qc_report(panel: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Summarize each market's rows, actors, excess duplicate rows, null values, quarters and coverage classes."""
    return qc_from_series(actor_series(panel, by=by), by)


def qc_from_series(series: DataFrame, by: Keys) -> DataFrame:
    """Compute `qc_report` from an `actor_series` result."""
    return (
        series.withColumn("quarters", F.array_join("quarters", ","))
        .groupBy(*by, "market_quarters", "quarters")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_actors"),
            F.sum(F.col("n_rows") - F.col("n_quarters")).alias("duplicates"),
            F.sum("null_values").alias("null_values"),
            *[
                F.count_if(_coverage_status() == name).alias(f"{name}_actors")
                for name in ("full", "partial", "over")
            ],
        )
        .select(
            *by,
            "n_rows",
            "n_actors",
            "duplicates",
            "null_values",
            F.col("market_quarters").alias("n_quarters"),
            "quarters",
            "full_actors",
            "partial_actors",
            "over_actors",
        )
    )


def duplicate_keys(panel: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Return keys with multiple rows. ``conflicting`` distinguishes differing values from exact duplicates."""
    is_partially_null = F.count("subscribers").between(1, F.count("*") - 1)
    values_differ = F.coalesce(
        F.min("subscribers") != F.max("subscribers"), F.lit(False)
    )
    key_cols = [*by, "actor", "quarter"]
    return (
        repartition_for_grouping(panel, key_cols)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("copies"),
            (F.count("*") - 1).alias("surplus"),
            F.min("subscribers").alias("min_subscribers"),
            F.max("subscribers").alias("max_subscribers"),
            (is_partially_null | values_differ).alias("conflicting"),
        )
        .filter(F.col("copies") > 1)
    )


def duplicates_from_series(panel: DataFrame, series: DataFrame, by: Keys) -> DataFrame:
    """Compute `duplicate_keys`, shuffling only actors with duplicates in `actor_series` if they can be broadcast."""
    actor_keys = [*by, "actor"]
    dup_actors = materialize_lookup(
        series.filter(F.col("n_rows") > F.col("n_quarters")).select(actor_keys)
    )
    return duplicate_keys(
        (
            panel
            if dup_actors.n_rows is None
            else join_lookup(panel, dup_actors, actor_keys, "semi")
        ),
        by=by,
    )


@markets_optional
def market_periods(panel: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """List every calendar quarter in each market's range. Missing ones get ``n_rows`` 0 and a null ``period_index``."""
    market_window = Window.partitionBy(*by).orderBy("quarter")
    observed_quarters = (
        panel.groupBy(*by, "quarter")
        .agg(F.count("*").alias("n_rows"))
        .withColumns(
            {
                "_index": quarter_index(),
                "period_index": F.row_number().over(market_window).cast("long"),
            }
        )
        .withColumn(
            "_until", F.coalesce(F.lead("_index").over(market_window) - 1, "_index")
        )
    )
    has_rows = F.col("_covered") == F.col("_index")
    return observed_quarters.withColumn(
        "_covered", F.explode(F.sequence("_index", "_until"))
    ).select(
        *by,
        quarter_label("_covered").alias("quarter"),
        F.when(has_rows, F.col("n_rows")).otherwise(0).alias("n_rows"),
        F.when(has_rows, F.col("period_index")).alias("period_index"),
    )


@markets_optional
def analysis_readiness(
    panel: DataFrame, *, by: Keys = MARKET_KEYS, anchors: Anchors = DEFAULT_ANCHORS
) -> DataFrame:
    """Report whether each market is ready for ledger, feature and segment analysis, with any blocking issues."""
    return readiness_from_series(
        actor_series(panel, by=by, anchors=anchors), by, anchors
    )


def readiness_from_series(series: DataFrame, by: Keys, anchors: Anchors) -> DataFrame:
    """Compute `analysis_readiness` from an `actor_series` result built with the same ``anchors``."""
    anchor_duplicates = (F.col("start_rows") > 1).cast("int") + (
        F.col("end_rows") > 1
    ).cast("int")
    checks = series.groupBy(
        *by,
        F.array_join(absent_quarters(anchors.quarters), ",").alias("missing_anchors"),
    ).agg(
        F.sum(anchor_duplicates).alias("ledger_duplicates"),
        F.count_if(_coverage_status() == "full").alias("full_actors"),
        F.count_if(has_gaps_masked_by_duplicates()).alias("feature_duplicates"),
    )
    is_valid = (F.col("missing_anchors") == "") & (
        F.col("ledger_duplicates") + F.col("feature_duplicates") == 0
    )
    return checks.withColumn(
        "ready", is_valid & (F.col("full_actors") >= MIN_ACTORS_TO_CLUSTER)
    )


@markets_optional
def partial_actors(panel: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Return actors that launched, exited or skipped quarters within their market's observed quarters."""
    first_position = F.array_position("quarters", F.col("first_quarter"))
    last_position = F.array_position("quarters", F.col("last_quarter"))
    return (
        actor_series(panel, by=by)
        .filter(F.col("n_quarters") < F.col("market_quarters"))
        .withColumns(
            {
                "first_quarter": quarter_label("first_index"),
                "last_quarter": quarter_label("last_index"),
            }
        )
        .select(
            *by,
            "actor",
            "first_quarter",
            "last_quarter",
            "n_quarters",
            (first_position > 1).alias("launched"),
            (last_position < F.col("market_quarters")).alias("exited"),
            (last_position - first_position + 1 - F.col("n_quarters")).alias(
                "inner_gaps"
            ),
        )
    )


@markets_optional
def actor_name_variants(panel: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Return names in a market that differ only in case, whitespace or Unicode form, with the most frequent variant."""
    name_counts = (
        repartition_for_grouping(panel.select(*by, "actor"), [*by, "actor"])
        .groupBy(*by, "actor")
        .agg(F.count("*").alias("n_rows"))
    )
    name_counts = checkpoint(with_normalized_name(name_counts, "actor"))
    canonical_names = (
        repartition_for_grouping(name_counts, [*by, "plain"])
        .groupBy(*by, "plain")
        .agg(
            F.count("*").alias("spellings"),
            F.min_by("actor", F.struct(-F.col("n_rows"), "actor")).alias("usual"),
        )
        .filter(F.col("spellings") > 1)
    )
    variants = join_lookup(
        name_counts, materialize_lookup(canonical_names), [*by, "plain"]
    )
    return variants.select(*by, "actor", "n_rows", F.col("usual").alias("usual_actor"))


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise `DataQualityError` with sample rows if ``violations`` is not empty."""
    examples = violations.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise DataQualityError(
            f"{message}, for example: {'; '.join(str(row.asDict()) for row in examples)}"
        )


def require_unique_keys(panel: DataFrame, *, by: Keys = MARKET_KEYS) -> None:
    """Raise `DataQualityError` if any (market, actor, quarter) key is duplicated."""
    require_empty(
        duplicate_keys(panel, by=by).select(*by, "actor", "quarter", "copies"),
        "The panel repeats keys",
    )


def require_quarters(
    panel: DataFrame, quarters: Sequence[str], *, by: Keys = MARKET_KEYS
) -> None:
    """Raise `DataQualityError` if any market is missing one of ``quarters``."""
    missing_quarters = market_calendars(panel, by=by).select(
        *by, absent_quarters(quarters).alias("absent")
    )
    require_empty(
        missing_quarters.filter(F.size("absent") > 0),
        "Markets lack quarters that the analysis needs",
    )
