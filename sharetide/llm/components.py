"""Connected components of an edge table, by hooking and pointer jumping (Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetide.llm.staging import StagedTable, stage
from sharetide.operators.groups import join_lookup


def connected_components(edges: DataFrame, n_edges: int | None = None) -> DataFrame:
    """Map each non-isolated ``node`` in the two-column ``edges`` to its ``root``, the smallest node in its component.

    In each iteration, a node takes its smallest lower neighbour as its parent. Its parent edge is redirected to the
    grandparent and all other edges to the parents of their endpoints, until every component is a star. The edge count
    never grows, and high-degree nodes only affect a partial aggregate and joins whose skewed partitions can be split.
    """
    staged_edges = _stage_edges(edges, *map(F.col, edges.columns), n_edges)
    while True:
        endpoints = staged_edges.rows.selectExpr(
            "stack(2, high, low, low, NULL) AS (node, lower)"
        )
        parents = endpoints.groupBy("node").agg(
            F.min("lower").alias("parent"), F.count("*").alias("degree")
        )
        internal_nodes = parents.filter("parent IS NOT NULL AND degree > 1").drop(
            "degree"
        )
        staged_parents = stage(
            internal_nodes, "component-parents", work=2 * staged_edges.n_rows
        )
        if staged_parents.n_rows == 0:
            roots = staged_edges.rows.select(
                F.col("low").alias("node"), F.col("low").alias("root")
            ).distinct()
            return staged_edges.rows.toDF("node", "root").unionByName(roots)

        joined_edges = staged_edges.rows
        lookup = staged_parents.lookup
        for endpoint in ("high", "low"):
            joined_edges = join_lookup(
                joined_edges,
                lookup._replace(rows=lookup.rows.toDF(endpoint, f"above_{endpoint}")),
                [endpoint],
                "left",
            )
        high_parent = F.coalesce("above_high", "low")
        low_parent = F.coalesce("above_low", "low")
        src = F.when(high_parent == F.col("low"), F.col("high")).otherwise(high_parent)
        previous_edges = staged_edges
        staged_edges = _stage_edges(joined_edges, src, low_parent, staged_edges.n_rows)
        previous_edges.discard()
        staged_parents.discard()


def _stage_edges(
    edges: DataFrame, src: Column, dst: Column, n_edges: int | None
) -> StagedTable:
    canonical_edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return stage(
        canonical_edges.filter("high > low").distinct(), "component-links", work=n_edges
    )
