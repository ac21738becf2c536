"""Distributed metric-space join that recursively partitions regions around pivots until each fits in one task."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetide.llm.staging import stage, with_key_aggregates
from sharetide.llm.voronoi import (
    PIVOT_SAMPLE,
    PROGRESS,
    RegionJoin,
    ShingleSets,
    cells,
    choose_pivots,
)
from sharetide.operators.groups import (
    join_lookup,
    apply_per_group,
    extend_schema,
    top_n_per_group,
)
from sharetide.runtime import rows_per_task, task_count

_ROW_COLUMNS = ["region", "node", "copies", "shingles", "probe", "target"]
_BASE_COST_PER_SET = 256
_COST_PER_TASK_ROW = 8
_MIN_TASK_COST = 16_000


def mass() -> Column:
    """Estimate a row's cost as its shingle count plus a fixed overhead that caps the number of small sets per task."""
    return F.size("shingles").cast("long") + _BASE_COST_PER_SET


def task_cost_budget(spark: SparkSession) -> int:
    return _COST_PER_TASK_ROW * rows_per_task(spark)


def join_regions(sets: DataFrame, threshold: Fraction, total_mass: int) -> DataFrame:
    """Self-join the non-empty ``shingles`` sets within each ``region``. Each ``node`` represents ``copies`` documents.

    Returns ``node``, ``root`` and ``links`` columns. The node-root edges have the same connected components as the full
    similarity graph, and a node's ``links`` sum to the number of similar documents in other nodes.

    A region that pivot splitting no longer shrinks is a dense cluster and is compared in bounded-size tiles. Tiling
    also applies to a region that fits in one task but costs several times the per-task share of ``total_mass``.
    """
    budget = task_cost_budget(sets.sparkSession)
    cost_per_task = max(total_mass // task_count(sets.sparkSession), _MIN_TASK_COST)
    rows = sets.withColumns(
        {
            "probe": F.lit(True),
            "target": F.lit(True),
            "parent_mass": F.lit(None).cast("long"),
        }
    )
    join_inputs = []
    link_dfs = []
    single_tile = F.lit(0).alias("tile")
    while True:
        large_regions = stage(
            _large_regions(rows, budget, cost_per_task),
            "join-regions",
            n_to_split=F.count_if("split"),
        )
        if large_regions.n_rows == 0:
            join_inputs.append(rows.select(*_ROW_COLUMNS, single_tile))
            break
        with_sizes = join_lookup(rows, large_regions.lookup, ["region"], "left")
        join_inputs += [
            with_sizes.filter("split IS NULL").select(*_ROW_COLUMNS, single_tile),
            _replicate_to_tiles(with_sizes.filter("NOT split")),
        ]
        if not large_regions.totals["n_to_split"]:
            break
        cell_rows = stage(
            _split_regions(with_sizes.filter("split"), threshold), "join-cells"
        ).rows
        link_dfs.append(_clique_links(cell_rows.filter("clique")))
        rows = cell_rows.filter("NOT clique")
    link_dfs.append(
        _join_in_tasks(reduce(DataFrame.unionByName, join_inputs), threshold)
    )
    return reduce(DataFrame.unionByName, link_dfs)


def _large_regions(rows: DataFrame, budget: int, cost_per_task: int) -> DataFrame:
    """Return the regions that need multiple tasks, with their probe and target block counts and a ``split`` flag."""

    def side_cost(side: str) -> Column:
        return F.sum(F.when(F.col(side), mass()).otherwise(0))

    def count_blocks(side: str) -> Column:
        desired_blocks = F.greatest(
            F.ceil(side_cost(side) / budget),
            F.floor(F.sqrt(side_cost(side) / cost_per_task)),
        )
        return F.greatest(F.least(desired_blocks, F.count_if(side)), F.lit(1))

    has_shrunk = F.coalesce(
        side_cost("target") <= PROGRESS * F.max("parent_mass"), F.lit(True)
    )
    sizes = rows.groupBy("region").agg(
        count_blocks("probe").alias("probe_blocks"),
        count_blocks("target").alias("target_blocks"),
        side_cost("target").alias("target_mass"),
        (
            has_shrunk & (F.least(side_cost("probe"), side_cost("target")) > budget)
        ).alias("split"),
    )
    return sizes.filter("probe_blocks > 1 OR target_blocks > 1")


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(n_blocks_col))


def _explode_blocks(n_blocks_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(n_blocks_col) - 1))


def _replicate_to_tiles(rows: DataFrame) -> DataFrame:
    """Replicate rows so that each (probe block, target block) pair in a region forms one ``tile``."""
    probes = rows.filter("probe").select(
        "*", _explode_blocks("target_blocks").alias("j")
    )
    targets = rows.filter("target").select(
        "*", _explode_blocks("probe_blocks").alias("i")
    )
    tiled = probes.withColumns(
        {"i": _assign_block("probe_blocks"), "target": F.lit(False)}
    ).unionByName(
        targets.withColumns(
            {"j": _assign_block("target_blocks"), "probe": F.lit(False)}
        )
    )
    return tiled.select(
        *_ROW_COLUMNS, (F.col("i") * F.col("target_blocks") + F.col("j")).alias("tile")
    )


def _split_regions(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Split regions into Voronoi cells. All blocks of a region get the same sample, so they choose the same pivots."""

    def assign_cells(block: pa.Table) -> pa.Table:
        in_sample = _to_mask(block, "sample")
        pivots = choose_pivots(_to_sets(block.filter(in_sample).sort_by("node")))
        probes = _to_mask(block, "probe") & ~in_sample
        targets = _to_mask(block, "target") & ~in_sample
        region = block["region"][0].as_py()
        passthrough = block.select(["node", "copies", "target_mass", "shingles"])
        cell_tables = []
        for cell in cells(_to_sets(block), probes, targets, pivots, threshold):
            in_cell = cell.probes | cell.targets
            cell_rows = passthrough.filter(in_cell)
            n_rows = int(in_cell.sum())
            columns = dict(zip(cell_rows.column_names, cell_rows.columns, strict=True))
            if cell.clique:
                columns["shingles"] = pa.nulls(n_rows, cell_rows["shingles"].type)
            columns |= {
                "region": pa.repeat(f"{region}/{cell.name}", n_rows),
                "clique": pa.repeat(cell.clique, n_rows),
            }
            cell_tables.append(
                pa.table(
                    columns
                    | {"probe": cell.probes[in_cell], "target": cell.targets[in_cell]}
                )
            )
        return pa.concat_tables(cell_tables)

    sample = top_n_per_group(
        rows.filter("probe"), ["region"], [F.xxhash64("region", "node")], PIVOT_SAMPLE
    ).drop("position")
    replicated_sample = sample.select(
        "*",
        F.lit(True).alias("sample"),
        _explode_blocks("target_blocks").alias("block"),
    )
    blocks = rows.withColumns(
        {"sample": F.lit(False), "block": _assign_block("target_blocks")}
    ).unionByName(replicated_sample)
    cell_fields = "region string, clique boolean, probe boolean, target boolean"
    schema = extend_schema(
        rows, ["node", "copies", "target_mass", "shingles"], cell_fields
    )
    return apply_per_group(
        blocks, ["region"], assign_cells, schema, part="block"
    ).withColumnRenamed("target_mass", "parent_mass")


def _clique_links(members: DataFrame) -> DataFrame:
    """Count links by aggregation and connect each clique as a star, since all its members are pairwise similar."""
    target_copies = F.when(F.col("target"), F.col("copies")).otherwise(0)
    totals = with_key_aggregates(
        members.drop("shingles"),
        "region",
        {"root": F.min("node"), "all": F.sum(target_copies)},
    )
    return totals.select(
        "node",
        "root",
        F.when(F.col("probe"), F.col("all") - target_copies)
        .otherwise(0)
        .alias("links"),
    )


def _join_in_tasks(rows: DataFrame, threshold: Fraction) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        region_join = RegionJoin(
            _to_sets(tile), nodes, tile["copies"].to_numpy(), threshold
        )
        region_join.run(_to_mask(tile, "probe"), _to_mask(tile, "target"))
        roots = nodes[region_join.root]
        has_match = (roots != nodes) | (region_join.links > 0)
        return pa.table(
            {
                "node": nodes[has_match],
                "root": roots[has_match],
                "links": region_join.links[has_match],
            }
        )

    return apply_per_group(
        rows,
        ["region"],
        join_tile,
        extend_schema(rows, [], "node long, root long, links long"),
        part="tile",
    )


def _to_sets(block: pa.Table) -> ShingleSets:
    return ShingleSets.of(block["shingles"].to_numpy(zero_copy_only=False))


def _to_mask(block: pa.Table, col_name: str) -> np.ndarray:
    return block[col_name].to_numpy(zero_copy_only=False)
