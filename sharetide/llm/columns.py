"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetide.runtime import task_count


def text_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive scan of an array with an associative function (prefix sums by default).

    Recursive doubling (Hillis-Steele) takes O(n log n) steps, whereas appending results one at a time takes O(n^2).
    """

    def scan_step(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(
                combine(F.get(acc, i - offset), x)
            ),
        )

    return let(
        values, lambda arr: F.aggregate(_powers_of_two(F.size(arr)), arr, scan_step)
    )


def count_at_most(sorted_values: Column, value: Column) -> Column:
    """Count the elements less than or equal to ``value`` in an ascending array, using binary search."""
    return F.aggregate(
        F.reverse(_powers_of_two(F.size(sorted_values))),
        F.lit(0),
        lambda n, step: F.when(
            F.get(sorted_values, n + step - 1) <= value, n + step
        ).otherwise(n),
    )


def _powers_of_two(upper_bound: Column) -> Column:
    exponents = F.sequence(
        F.lit(0), F.length(F.bin(F.greatest(upper_bound, F.lit(1)))) - 1
    )
    return F.transform(
        exponents, lambda exponent: F.pow(F.lit(2), exponent).cast("int")
    )


def passthrough_columns(docs: DataFrame) -> list[str]:
    """Return the positional aliases that `with_working_columns` assigns to the columns of ``docs``."""
    return [f"_{i}" for i in range(len(docs.columns))]


def with_working_columns(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Add an operator's working columns, aliasing the input columns to avoid name collisions."""
    return docs.select("*", *working_cols.values()).toDF(
        *passthrough_columns(docs), *working_cols
    )


def restore_columns(rows: DataFrame, docs: DataFrame, **new_cols: Column) -> DataFrame:
    """Restore the columns of ``docs`` from ``rows`` and append ``new_cols``, which replace any of the same name."""
    original_cols = [
        F.col(alias).alias(name)
        for alias, name in zip(passthrough_columns(docs), docs.columns)
        if name.lower() not in new_cols
    ]
    return rows.select(
        *original_cols, *[column.alias(name) for name, column in new_cols.items()]
    )


def sort_by_hash(rows: DataFrame, key: str) -> DataFrame:
    """Sort by a uniformly distributed 64-bit ``key``. Range boundaries are known, so no sampling pass is needed."""
    n_partitions = task_count(rows.sparkSession)
    high_bits = F.shiftright(key, 32) + F.lit(1 << 31)
    return rows.repartitionById(
        n_partitions, F.shiftright(high_bits * n_partitions, 32).cast("int")
    ).sortWithinPartitions(key)
