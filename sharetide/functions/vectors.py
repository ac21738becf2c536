"""Expressions for feature vectors stored as one column per dimension.

The expressions are unrolled to stay eligible for whole-stage codegen. They are written as SQL because iterative jobs
rebuild them on every iteration, and each operator on a Python ``Column`` costs several calls into the JVM.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STDDEV = 1e-9

# Beyond this many centroids the generated method would grow too large for the JVM to compile.
_MAX_UNROLLED_CENTROIDS = 12


def sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def expand_sql_template(
    template: str, columns: Sequence[str], separator: str = ", "
) -> str:
    """Render a SQL template per column and join the results. ``{x}`` is the quoted name and ``{i}`` the index."""
    return separator.join(
        template.format(x=f"`{name}`", i=i) for i, name in enumerate(columns)
    )


def uniform_hash(*columns: str) -> Column:
    """Hash ``columns`` to a pseudo-random number between 0 and 1 that is deterministic across retries."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5


def moments(columns: Sequence[str]) -> Column:
    """Aggregate to a struct of row count ``n`` and per-column ``mean`` and ``deviation`` (population stddev) arrays."""
    means = expand_sql_template("avg({x})", columns)
    stddevs = expand_sql_template("stddev_pop({x})", columns)
    return F.expr(
        f"struct(count(*) AS n, array({means}) AS mean, array({stddevs}) AS deviation)"
    )


def z_scores(columns: Sequence[str], moments_col: str) -> dict[str, Column]:
    """Standardize each column as ``z_<column>`` using the `moments` in ``moments_col``. Constant columns yield 0."""

    def z_score(i: int, name: str) -> Column:
        mean = f"{moments_col}.mean[{i}]"
        stddev = f"{moments_col}.deviation[{i}]"
        return F.expr(
            f"if({stddev} >= {MIN_STDDEV}, (`{name}` - {mean}) / {stddev}, 0d)"
        )

    return {f"z_{name}": z_score(i, name) for i, name in enumerate(columns)}


def _squared_distance(columns: Sequence[str], centroid_expr: str) -> str:
    diff = f"({{x}} - get({centroid_expr}, {{i}}))"
    return expand_sql_template(f"{diff} * {diff}", columns, " + ")


def distance(columns: Sequence[str], centroid_col: str) -> Column:
    """Return the Euclidean distance from the row's feature vector to the coordinate array in ``centroid_col``."""
    return F.expr(f"sqrt({_squared_distance(columns, centroid_col)})")


def squared_distances(
    columns: Sequence[str], centroids_col: str, max_centroids: int
) -> Column:
    """Return an array of the squared `distance` to each centroid in ``centroids_col``, possibly padded with nulls."""
    if max_centroids > _MAX_UNROLLED_CENTROIDS:
        return F.expr(
            f"transform({centroids_col}, _centre -> {_squared_distance(columns, '_centre')})"
        )
    unrolled = [
        _squared_distance(columns, f"get({centroids_col}, {j})")
        for j in range(max_centroids)
    ]
    return F.expr(f"array({', '.join(unrolled)})")


def argmin(array_col: str) -> Column:
    """Return the zero-based index of the smallest array element. Ties resolve to the first occurrence."""
    return F.expr(f"int(array_position({array_col}, array_min({array_col})) - 1)")
