"""Joins, top-N selection and per-group ranking that stay parallel under data skew.

A window partitioned by market would send a nationwide market to a single task. The analyses use such windows only
over rows that are already bounded (one per quarter, or a top-N result) and these functions everywhere else.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sharetide.conventions import MARKET_KEYS, SINGLE_MARKET_KEY, Keys
from sharetide.functions.arithmetic import zero_if_null
from sharetide.kernels.blocks import coalesce_batches, group_batches_by_key
from sharetide.runtime import (
    broadcast_rows,
    checkpoint,
    rows_per_task,
    scratch_folder,
    task_count,
)

_SAMPLED_ROWS_PER_TASK = 100
_MIN_POINTS_PER_TASK = 5_000
# A task can group this many narrow rows for each one that it could sort or render.
_GROUP_TO_SORT_RATIO = 2


class MaterializedLookup(NamedTuple):
    """A materialized lookup table. ``n_rows`` is None if it is too large to broadcast."""

    rows: DataFrame
    n_rows: int | None

    def times(self, tasks_per_row: int) -> int | None:
        """Return the task count at ``tasks_per_row`` tasks per row, or None if ``n_rows`` is None."""
        return None if self.n_rows is None else self.n_rows * tasks_per_row


def markets_optional(analysis: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an analysis to accept ``by=[]``, for single-market tables that have no market key column."""

    @wraps(analysis)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        if kwargs.get("by", MARKET_KEYS):
            return analysis(*args, **kwargs)
        keyed_args = [
            (
                arg.withColumn(SINGLE_MARKET_KEY, F.lit(0))
                if isinstance(arg, DataFrame)
                else arg
            )
            for arg in args
        ]
        return analysis(*keyed_args, **kwargs | {"by": [SINGLE_MARKET_KEY]}).drop(
            SINGLE_MARKET_KEY
        )

    return wrapper


def materialize_lookup(lookup: DataFrame) -> MaterializedLookup:
    """Write a lookup to the shared scratch folder and count its rows, so that joins can broadcast it if it is small.

    This truncates the lineage. Unlike a checkpoint it also resets Spark's size estimate, which otherwise squares with
    every pass of an iterative join.
    """
    spark = lookup.sparkSession
    observation = Observation()
    path = scratch_folder(spark, "lookup")
    lookup.observe(observation, F.count("*").alias("n_rows")).write.parquet(path)
    materialized_df = spark.read.schema(lookup.schema).parquet(path)
    n_rows = observation.get["n_rows"]
    return MaterializedLookup(
        materialized_df, n_rows if n_rows <= broadcast_rows(spark) else None
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | MaterializedLookup,
    keys: Keys,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has few rows per key, using null-safe equality to match ``groupBy``.

    The lookup is broadcast only if we or Spark have measured it to be small. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only in a join that reads both sides directly from a shuffle and whose partitioning no
    later step reuses. A join to an aggregate on the same keys, or two such joins in a row, would not qualify. So the
    join also compares a hash of the keys, seeded differently for each join, which forces a dedicated shuffle.
    """
    if isinstance(lookup, MaterializedLookup):
        lookup = lookup.rows if lookup.n_rows is None else F.broadcast(lookup.rows)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    seed = zlib.crc32(" ".join([how, *df.columns, *lookup.columns]).encode())
    left_keys_sql = ", ".join(f"`{key}`" for key in keys)
    right_keys_sql = ", ".join(
        f"try_cast(`{key_aliases[key]}` AS {df.schema[key].dataType.simpleString()})"
        for key in keys
    )
    conditions = [
        *(f"`{key}` <=> `{key_aliases[key]}`" for key in keys),
        f"hash({seed}, {left_keys_sql}) = hash({seed}, {right_keys_sql})",
    ]
    return df.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*key_aliases.values())


def find_hot_keys(df: DataFrame, keys: Keys) -> MaterializedLookup:
    """Find the keys with more than `rows_per_task` rows, as estimated from a sample, for `join_lookup_salted`."""
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task(spark))
    tasks_needed = F.least(
        F.ceil(F.count("*") / (fraction * rows_per_task(spark))),
        F.lit(task_count(spark)),
    )
    salt_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(tasks_needed.alias("_salts"))
    )
    return materialize_lookup(salt_counts.filter(F.col("_salts") > 1))


def join_lookup_salted(
    df: DataFrame,
    lookup: DataFrame | MaterializedLookup,
    keys: Keys,
    how: str = "inner",
) -> DataFrame:
    """Run `join_lookup` with key salting, for raw data in which a hot key may consist of many duplicate rows.

    Duplicates compress to almost nothing, and AQE detects skew by compressed size. So the keys from `find_hot_keys`
    are salted and their lookup rows replicated for each salt. This affects only partitioning, never the result.
    Unless the lookup is measured to be small, ``df`` is scanned twice.
    """
    if isinstance(lookup, MaterializedLookup):
        if lookup.n_rows is not None:
            return join_lookup(df, lookup, keys, how)
        lookup = lookup.rows
    hot_keys = find_hot_keys(df, keys)
    if hot_keys.n_rows == 0:
        return join_lookup(df, lookup, keys, how)

    n_salts = F.coalesce("_salts", F.lit(1))
    # Unlike a random salt, one derived from row content and source partition ID is stable across task retries.
    salt = F.pmod(F.hash(*df.columns).cast("long") + F.spark_partition_id(), n_salts)
    salted_df = join_lookup(df, hot_keys, keys, "left").withColumn("_salts", salt)
    replicated_lookup = join_lookup(lookup, hot_keys, keys, "left").withColumn(
        "_salts", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return join_lookup(salted_df, replicated_lookup, [*keys, "_salts"], how).drop(
        "_salts"
    )


def repartition_for_grouping(
    df: DataFrame,
    keys: Keys,
    *,
    sized_by: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Repartition ``df`` into partitions of bounded size, for a grouping by ``keys`` that barely reduces the row count.

    Otherwise Spark's partial aggregation would build a hash table as large as each uncompressed input partition.
    If any key is too large for one task, rows are also partitioned by source partition ID, and the aggregation merges
    the partial results. Sampling ``df``, or ``sized_by`` as in `split_by_size`, affects only partitioning, never the
    result. If every key is known to fit in one task, pass ``n_rows`` to skip the sampling job.
    """
    spark = df.sparkSession
    max_rows = _GROUP_TO_SORT_RATIO * rows_per_task(spark)
    max_group_size = 0
    if n_rows is None:
        fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / max_rows)
        key_counts = (
            (df if sized_by is None else sized_by)
            .select(*keys)
            .sample(fraction, seed=0)
            .groupBy(*keys)
            .count()
        )
        n_rows, max_group_size = (
            n / fraction
            for n in key_counts.agg(
                zero_if_null(F.sum("count")), zero_if_null(F.max("count"))
            ).first()
        )
    n_tasks = max(math.ceil(n_rows / max_rows), spark.sparkContext.defaultParallelism)
    if max_group_size <= max_rows:
        return df.repartition(n_tasks, *keys)
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartition(n_tasks, *keys, "_origin")
        .drop("_origin")
    )


def split_by_size(
    df: DataFrame, keys: Keys, max_rows: int, *, sized_by: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_rows`` rows and larger groups. The second result is None if empty.

    This triggers a count job. ``sized_by`` is a cheaper DataFrame to count instead, with at least as many rows per key.
    """
    sizing_df = df if sized_by is None else sized_by
    large_keys = materialize_lookup(
        sizing_df.groupBy(*keys).count().filter(F.col("count") > max_rows).select(*keys)
    )
    if large_keys.n_rows == 0:
        return df, None
    return join_lookup(df, large_keys, keys, "anti"), join_lookup(
        df, large_keys, keys, "semi"
    )


def apply_per_group(
    df: DataFrame,
    keys: Keys,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
    *,
    part: str | None = None,
    worth: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each group as one Arrow table. The caller must ensure that group sizes are bounded.

    This is like ``applyInArrow``, except that many groups share a batch between the JVM and Python. A typical market
    has so few actors that a separate Arrow stream would cost more than fitting its model.

    ``part`` names a column of consecutive integers that splits each group into subgroups, which are distributed
    round-robin across tasks. ``worth`` is the estimated number of useful tasks, passed to `task_count`.
    """
    group_keys = [*keys, part] if part else list(keys)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return coalesce_batches(map(func, group_batches_by_key(batches, group_keys)))

    n_tasks = task_count(df.sparkSession, worth)
    partition_id = F.pmod(
        F.hash(*keys).cast("long") + (F.col(part) if part else 0), F.lit(n_tasks)
    ).cast("int")
    return (
        df.repartitionById(n_tasks, partition_id)
        .sortWithinPartitions(*group_keys)
        .mapInArrow(process_partition, schema)
    )


def estimate_task_count(points: DataFrame) -> int:
    """Estimate the number of tasks to use for numeric work on checkpointed ``points``."""
    return points.count() // _MIN_POINTS_PER_TASK


def extend_schema(df: DataFrame, columns: Sequence[str], extra_ddl: str) -> StructType:
    """Build a schema from the given ``columns`` of ``df``, followed by the fields defined in ``extra_ddl``."""
    return StructType(
        [*(df.schema[name] for name in columns), *StructType.fromDDL(extra_ddl)]
    )


def top_n_per_group(
    df: DataFrame, keys: Keys, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based ``position``.

    Spark limits every partition to ``n`` rows per group before the shuffle, but only up to a configured threshold.
    Larger values of ``n`` fall back to a full ranking.
    """
    if n < 0:
        raise ValueError(f"A top list cannot have {n} rows")
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return number_rows(df, keys, order_by).filter(F.col("position") <= n)
    ranked_df = df.withColumn(
        "position", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("position") <= n).withColumn(
        "position", F.col("position").cast("long")
    )


def number_rows(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[Column | str],
    *,
    accumulate: str | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the ``running_total`` of the ``accumulate`` column, if given.

    Groups that fit in one task use a plain window. Larger ones are range-partitioned and numbered in
    parallel. See `split_by_size` for ``sized_by``.
    """
    increments = {"position": F.lit(1)}
    if accumulate:
        increments["running_total"] = zero_if_null(accumulate)
    small_groups, large_groups = split_by_size(
        df, keys, rows_per_task(df.sparkSession), sized_by=sized_by
    )
    numbered_df = _running_sums(small_groups, keys, order_by, increments)
    return (
        numbered_df
        if large_groups is None
        else numbered_df.unionByName(
            _range_partitioned_running_sums(large_groups, keys, order_by, increments)
        )
    )


def _running_sums(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[Column | str],
    increments: dict[str, Column],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {
            name: F.sum(increment).over(running_window)
            for name, increment in increments.items()
        }
    )


def _range_partitioned_running_sums(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[Column | str],
    increments: dict[str, Column],
) -> DataFrame:
    """Compute each group's running sums within range partitions, then add its totals from the preceding partitions."""
    n_partitions = task_count(df.sparkSession)
    # Including the source partition ID in the range key lets identical rows span several partitions.
    tagged_df = df.withColumn("_slice", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        n_partitions, *keys, *order_by, "_slice"
    )
    # Range bounds are sampled, so checkpoint to ensure the sums and the offsets read the same partitioning.
    checkpointed_df = checkpoint(
        partitioned_df.withColumn("_slice", F.spark_partition_id())
    )

    partition_keys = [*keys, "_slice"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        checkpointed_df.groupBy(*partition_keys)
        .agg(*[F.sum(increment).alias(name) for name, increment in increments.items()])
        .select(
            *partition_keys,
            F.struct(
                *[
                    zero_if_null(F.sum(name).over(preceding_window)).alias(name)
                    for name in increments
                ]
            ).alias("_at"),
        )
    )
    local_sums = _running_sums(
        checkpointed_df.repartitionById(n_partitions, "_slice"),
        partition_keys,
        order_by,
        increments,
    )
    return (
        join_lookup(local_sums, materialize_lookup(offsets), partition_keys)
        .withColumns({name: F.col(name) + F.col("_at")[name] for name in increments})
        .drop("_slice", "_at")
    )
