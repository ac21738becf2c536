"""Validate the provider's bulk export and convert it to a panel. Markets are keyed by country and KPI.

Negative and fractional values, empty names and duplicate rows are valid. All functions except `quarter_end_panel` and
those that count errors are row-level transformations, so they also support streaming DataFrames.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sharetide.conventions import EXPORT_MARKET_KEYS, DataQualityError
from sharetide.functions.quarters import quarter_of

# Required export columns, as spelled in the provider's sheet headers.
HEADERS = (
    "Actor_label",
    "Country_label",
    "Kpi_label_corporate",
    "Fact_date",
    "Kpi_value",
)
COLUMNS = tuple(header.lower() for header in HEADERS)


def is_valid_kpi_value() -> Column:
    """Check that ``kpi_value`` can be truncated to a 64-bit integer. NaN fails: Spark orders it above every number."""
    return F.isnotnull("kpi_value") & (F.abs("kpi_value") < 2.0**63)


def panel_columns() -> list[Column]:
    """Return the ``actor``, ``quarter`` and ``subscribers`` (truncated toward zero) columns for valid export rows."""
    return [
        F.col("actor_label").alias("actor"),
        quarter_of("fact_date").alias("quarter"),
        F.col("kpi_value").try_cast("long").alias("subscribers"),
    ]


def select_required_columns(export_df: DataFrame) -> DataFrame:
    """Select the five required columns, cast to their expected types. Unparseable dates and numbers become null.

    Raises:
        DataQualityError: If a required column is missing.
    """
    types = {field.name.lower(): field.dataType for field in export_df.schema}
    if missing_columns := sorted(set(COLUMNS) - set(types)):
        raise DataQualityError(
            f"The export lacks required columns: {', '.join(missing_columns)}"
        )
    date = F.col("fact_date")
    return export_df.select(
        *[
            F.col(label).cast("string").alias(label)
            for label in ("actor_label", *EXPORT_MARKET_KEYS)
        ],
        (
            date.try_cast("timestamp_ntz")
            if isinstance(types["fact_date"], StringType)
            else date
        ).alias("fact_date"),
        F.col("kpi_value").try_cast("double").alias("kpi_value"),
    )


def _error_conditions() -> dict[str, Column]:
    is_missing = F.isnull("kpi_value") | F.isnan("kpi_value")
    return {
        "missing_value": is_missing,
        "out_of_range": ~is_missing & ~is_valid_kpi_value(),
        "null_actor": F.isnull("actor_label"),
        "null_date": F.isnull("fact_date"),
        "null_country": F.isnull("country_label"),
        "null_kpi": F.isnull("kpi_label_corporate"),
    }


def _is_valid() -> Column:
    return reduce(operator.and_, map(F.isnotnull, COLUMNS), is_valid_kpi_value())


def validate_export(export_df: DataFrame) -> DataFrame:
    """Count errors per market and mark error-free markets as accepted. A null country or KPI forms its own group."""
    conditions = _error_conditions()
    return (
        select_required_columns(export_df)
        .groupBy(*EXPORT_MARKET_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(conditions["missing_value"]).alias("missing_values"),
            F.count_if(conditions["out_of_range"]).alias("out_of_range"),
            F.count_if(conditions["null_actor"]).alias("null_actors"),
            F.count_if(conditions["null_date"]).alias("null_dates"),
            F.count_if(~_is_valid()).alias("bad_rows"),
        )
        .withColumn("accepted", F.col("bad_rows") == 0)
    )


def validation_from_parts(
    invalid_df: DataFrame, valid_counts_df: DataFrame
) -> DataFrame:
    """Build the `validate_export` result from `invalid_rows` and valid row counts (``n_rows``), avoiding a rescan."""
    error_counts_df = validate_export(invalid_df).drop("accepted")
    combined_df = error_counts_df.unionByName(
        valid_counts_df.select(*EXPORT_MARKET_KEYS, "n_rows"), allowMissingColumns=True
    ).fillna(0)
    totals_df = combined_df.groupBy(*EXPORT_MARKET_KEYS).agg(
        *[F.sum(c).alias(c) for c in error_counts_df.drop(*EXPORT_MARKET_KEYS).columns]
    )
    return totals_df.withColumn("accepted", F.col("bad_rows") == 0)


def require_valid(export_df: DataFrame) -> None:
    """Raise `DataQualityError` with row counts per error type if any row is invalid."""
    counts = (
        select_required_columns(export_df)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in _error_conditions().items()
            ]
        )
        .first()
    )
    if any(counts):
        summary = ", ".join(
            f"{name}: {n_rows}" for name, n_rows in counts.asDict().items() if n_rows
        )
        raise DataQualityError(
            f"The export has invalid rows, {counts['missing_value']} without a kpi_value ({summary})"
        )


def invalid_rows(export_df: DataFrame) -> DataFrame:
    """Return the rows that `tidy_panel` filters out, with all failed checks listed in ``reasons``."""
    reasons = F.array_compact(
        F.array(
            *[
                F.when(condition, name)
                for name, condition in _error_conditions().items()
            ]
        )
    )
    return (
        select_required_columns(export_df)
        .filter(~_is_valid())
        .withColumn("reasons", reasons)
    )


def tidy_panel(export_df: DataFrame) -> DataFrame:
    """Map each valid export row to a panel row without aggregating. Monthly and duplicate rows yield duplicate keys."""
    return (
        select_required_columns(export_df)
        .filter(_is_valid())
        .select(*EXPORT_MARKET_KEYS, *panel_columns())
    )


def quarter_end_panel(export_df: DataFrame) -> DataFrame:
    """Return the latest valid value per market, actor and quarter, breaking ties by the largest value.

    Values are point-in-time snapshots, so monthly values are never summed across a quarter.
    """
    group_keys = [*EXPORT_MARKET_KEYS, "actor", "quarter"]
    return (
        select_required_columns(export_df)
        .filter(_is_valid())
        .select(*EXPORT_MARKET_KEYS, *panel_columns(), "fact_date")
        .groupBy(*group_keys)
        .agg(
            F.max(F.struct("fact_date", "subscribers")).alias("closing"),
            F.count("*").alias("source_rows"),
        )
        .select(*group_keys, "closing.*", "source_rows")
    )
