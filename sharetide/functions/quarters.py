"""Calendar quarters as labels (e.g. ``2021Q3``, which sort chronologically) and as consecutive integer indices."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from sharetide.conventions import Keys

QUARTERS_PER_YEAR = 4


def _format_quarter(year: Column, quarter: Column) -> Column:
    year_str = year.cast("string")
    return F.concat(
        F.when(year.between(0, 999), F.lpad(year_str, 4, "0")).otherwise(year_str),
        F.lit("Q"),
        quarter,
    )


def quarter_of(date_col: str) -> Column:
    """Return the quarter label of a date or timestamp. Timezone-naive values are used without conversion."""
    date = F.col(date_col).cast("date")
    return _format_quarter(F.year(date), F.quarter(date))


def quarter_index(label_col: str = "quarter") -> Column:
    """Convert a quarter label to an integer index, where consecutive quarters differ by one."""
    year = F.substring_index(label_col, "Q", 1).cast("int")
    return (
        year * QUARTERS_PER_YEAR + F.substring_index(label_col, "Q", -1).cast("int") - 1
    )


def quarter_label(index_col: str) -> Column:
    """Convert a quarter index to its label; the inverse of `quarter_index`."""
    index = F.col(index_col)
    return _format_quarter(
        F.floor(index / QUARTERS_PER_YEAR), F.pmod(index, F.lit(QUARTERS_PER_YEAR)) + 1
    )


def calendar_lag(value: str | Column, quarters: int, series_keys: Keys) -> Column:
    """Lag ``value`` by exactly ``quarters`` calendar quarters, returning null if that quarter is missing.

    Each series must have one row per quarter, so the window partition size is bounded by the number of quarters.
    """
    lag_window = (
        Window.partitionBy(*series_keys)
        .orderBy(quarter_index())
        .rangeBetween(-quarters, -quarters)
    )
    return F.max(value).over(lag_window)


def row_lag(value: str | Column, offset: int, series_keys: Keys) -> Column:
    """Lag ``value`` by ``offset`` rows in a series with one row per quarter. Missing quarters are skipped."""
    return F.lag(value, offset).over(
        Window.partitionBy(*series_keys).orderBy("quarter")
    )
