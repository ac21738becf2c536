"""Runtime helpers for checkpointing, per-task size limits and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
ROWS_PER_TASK = "spark.sharetide.rowsPerTask"
POINTS_PER_TASK = "spark.sharetide.pointsPerTask"
BROADCAST_ROWS = "spark.sharetide.broadcastRows"
STORE_BUCKETS = "spark.sharetide.storeBuckets"


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum group size a single task may sort or render. Larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))


def points_per_task(spark: SparkSession) -> int:
    """Return the maximum market size for a single-task model fit. Larger markets use a distributed fit."""
    return int(spark.conf.get(POINTS_PER_TASK, "8192"))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a model or lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS, "100000"))


def store_buckets(spark: SparkSession) -> int:
    """Return the bucket count for a new incrementally updated table. Defaults to one per shuffle partition."""
    return int(spark.conf.get(STORE_BUCKETS, None) or task_count(spark))


def task_count(spark: SparkSession, max_tasks: int | None = None) -> int:
    """Return the partition count for a CPU-bound stage, which AQE would otherwise coalesce by byte size.

    Uses the initial shuffle partition count, capped at ``max_tasks`` if given, but always at least one per core.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        shuffle_partitions if max_tasks is None else min(shuffle_partitions, max_tasks),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if ``df`` has fewer. Inputs with enough partitions are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors (``spark.checkpoint.dir``) and set it as the checkpoint directory.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="sharetide-")
    folder = folder.rstrip("/")
    if urlparse(folder).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared folder for a job with no configured output folder."""
    return f"{shared_folder(spark)}/sharetide/{job_name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Materialise a large DataFrame as Parquet: smaller than a `checkpoint`, with column pruning and new splits."""
    spark = df.sparkSession
    folder = scratch_folder(df.sparkSession, "rows")
    df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
