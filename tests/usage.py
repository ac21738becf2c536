"""Helpers for measuring Spark job resource usage from the session's task metrics."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class JobMetrics(NamedTuple):
    """Total shuffle rows written, the highest peak memory of any stage (mean bytes per task), and total rows scanned."""

    shuffled_rows: int
    task_memory: float
    rows_read: int


def collect_job_metrics(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> JobMetrics:
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)

    start_stage_id = run_marker_stage()
    job().write.format("noop").mode("append").save()
    stage_ids = [
        stage_id
        for stage_id in range(start_stage_id, run_marker_stage())
        if tracker.getStageInfo(stage_id)
    ]
    stages = [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    return JobMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        max(stage.peakExecutionMemory() / max(stage.numTasks(), 1) for stage in stages),
        sum(stage.inputRecords() for stage in stages),
    )


def make_large_panel(spark: SparkSession, n_rows: int) -> DataFrame:
    """Build a single-partition synthetic panel with 100 markets and two quarters per actor."""
    return spark.range(0, n_rows, 1, 1).selectExpr(
        "id div 2 % 100 AS market_id",
        "concat('actor ', id div 2) AS actor",
        "concat('2021Q', 1 + id % 2) AS quarter",
        "id % 977 AS subscribers",
    )
