"""Staging of intermediate tables in shared scratch storage, and skew-tolerant per-key aggregation."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from sharetide.operators.groups import MaterializedLookup, join_lookup
from sharetide.runtime import broadcast_rows, rows_per_task, scratch_folder, task_count
from sharetide.sources.store import resolve_hadoop_path

_BROADCAST_BYTES = 8 << 20
_SAMPLED_ROWS_PER_HOT_KEY = 100
_MIN_ROWS_PER_TASK = 20_000


class StagedTable(NamedTuple):
    """A table materialized in shared scratch storage. ``totals`` holds the metrics observed during the write."""

    rows: DataFrame
    n_rows: int
    totals: Mapping[str, Any]
    folder: str

    @property
    def lookup(self) -> MaterializedLookup:
        """The table as a lookup for `join_lookup`: broadcast if within the row and byte limits, otherwise shuffled."""
        fs, path = resolve_hadoop_path(self.rows.sparkSession, self.folder)
        within_row_limit = self.n_rows <= broadcast_rows(self.rows.sparkSession)
        can_broadcast = (
            within_row_limit
            and fs.getContentSummary(path).getLength() <= _BROADCAST_BYTES
        )
        return MaterializedLookup(self.rows, self.n_rows if can_broadcast else None)

    def discard(self) -> None:
        """Delete the files written by `stage`. Call this only when nothing will read them again."""
        fs, path = resolve_hadoop_path(self.rows.sparkSession, self.folder)
        fs.delete(path, True)


def stage(
    rows: DataFrame, name: str, *, work: int | None = None, **metrics: Column
) -> StagedTable:
    """Materialize ``rows`` in a new folder so they survive executor loss, observing ``metrics`` during the write.

    ``work`` is an upper bound on the narrow rows read by the final stage, used to coalesce small steps into few tasks.
    """
    spark = rows.sparkSession
    observation = Observation()
    if work is not None:
        rows = rows.coalesce(1 + work // _MIN_ROWS_PER_TASK)
    folder = scratch_folder(spark, name)
    aggregates = [metric.alias(label) for label, metric in metrics.items()]
    rows.observe(observation, F.count("*").alias("n_rows"), *aggregates).write.parquet(
        folder
    )
    return StagedTable(
        spark.read.schema(rows.schema).parquet(folder),
        observation.get["n_rows"],
        observation.get,
        folder,
    )


def common_values(values: DataFrame, n_rows: int) -> StagedTable:
    """Find hot keys in a single-column DataFrame of ``n_rows`` rows: values exceeding one task's share of a shuffle.

    They are estimated from a sample, so they may guide partitioning but must never affect results.
    """
    spark = values.sparkSession
    threshold = min(
        rows_per_task(spark),
        max(n_rows // task_count(spark), _SAMPLED_ROWS_PER_HOT_KEY),
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample_counts = values.sample(fraction, seed=0).groupBy(*values.columns).count()
    hot_keys = sample_counts.filter(F.col("count") > fraction * threshold).drop("count")
    return stage(hot_keys, "common-values", work=round(fraction * n_rows))


def with_key_aggregates(
    rows: DataFrame, key: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-key aggregates to each row, using partial aggregation and a join whose skewed partitions can be split."""
    return join_lookup(
        rows,
        rows.groupBy(key).agg(*[expr.alias(name) for name, expr in aggregates.items()]),
        [key],
    )


def with_sorted_key_aggregates(
    rows: DataFrame, key: str, aggregates: Mapping[str, Column], hot_keys: StagedTable
) -> DataFrame:
    """Add per-key aggregates with a single-shuffle window, falling back to `with_key_aggregates` for ``hot_keys``."""
    window_columns = {
        name: expr.over(Window.partitionBy(key)) for name, expr in aggregates.items()
    }
    if hot_keys.n_rows == 0:
        return rows.withColumns(window_columns)
    regular_df, skewed_df = (
        join_lookup(rows, hot_keys.lookup, hot_keys.rows.columns, how)
        for how in ("anti", "semi")
    )
    return regular_df.withColumns(window_columns).unionByName(
        with_key_aggregates(skewed_df, key, aggregates)
    )
