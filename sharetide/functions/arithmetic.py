"""Sums and ratios that return null instead of an error, NaN or infinity for missing values or zero denominators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def growth(current: str | Column, previous: str | Column) -> Column:
    """Return growth as a fraction of the previous value."""
    return F.try_divide(current, previous) - 1


def sum_where(condition: Column, value: str | Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(F.when(condition, value)))


def zero_if_null(value: str | Column) -> Column:
    return F.coalesce(value, F.lit(0))


def squared(col_name: str) -> Column:
    """Square a column as a double, since squaring values above about three billion overflows a 64-bit integer."""
    as_double = F.col(col_name).cast("double")
    return as_double * as_double


def exact_product(left: str, right: str) -> Column:
    """Multiply two 64-bit integer columns without overflow or loss of precision."""
    return F.col(left).cast("decimal(19,0)") * F.col(right).cast("decimal(19,0)")


def clip(value: Column, bounds: tuple[float, float]) -> Column:
    """Clamp a value to ``bounds``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    low, high = bounds
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def change_direction(current: Column, previous: Column) -> Column:
    """Classify the change from ``previous`` to ``current`` as ``up``, ``down`` or ``flat``."""
    return (
        F.when(current > previous, "up")
        .when(current < previous, "down")
        .otherwise("flat")
    )
