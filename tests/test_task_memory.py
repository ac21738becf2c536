"""Tests that per-task memory for aggregations by panel key stays bounded as input partitions grow."""

from __future__ import annotations

from pyspark.sql import functions as F

from sharetide import clean_panel
from sharetide.operators.geography import actor_footprint
from sharetide.operators.groups import repartition_for_grouping
from sharetide.operators.quality import duplicate_keys
from sharetide.operators.reshape import panel_pivot
from sharetide.runtime import ROWS_PER_TASK
from tests.compare import assert_same_rows
from tests.panels import settings
from tests.usage import make_large_panel, collect_job_metrics


def assert_flat_memory(spark, transform) -> None:
    with settings(spark, {ROWS_PER_TASK: 10_000}):
        small_peak, large_peak = (
            collect_job_metrics(
                spark, lambda n=n: transform(make_large_panel(spark, n))
            ).task_memory
            for n in (60_000, 300_000)
        )
    assert large_peak - small_peak < 4_000_000


def test_skewed_key_is_spread_across_partitions(spark):
    df = spark.range(0, 8000, 1, 8).selectExpr("if(id % 2 = 0, NULL, id) AS key")
    with settings(spark, {ROWS_PER_TASK: 100}):
        repartitioned_df = repartition_for_grouping(df, ["key"])
    assert_same_rows(repartitioned_df.groupBy("key").count(), df.groupBy("key").count())
    assert (
        repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2000
    )


def test_duplicate_keys_uses_bounded_task_memory(spark):
    assert_flat_memory(spark, duplicate_keys)


def test_panel_pivot_uses_bounded_task_memory(spark, tmp_path):
    assert_flat_memory(
        spark,
        lambda panel: panel_pivot(panel, ["2021Q1", "2021Q2"], quarantine_dir=tmp_path),
    )


def test_clean_panel_uses_bounded_task_memory(spark, tmp_path):
    assert_flat_memory(
        spark,
        lambda panel: clean_panel(panel, tmp_path / "clean", tmp_path / "quarantine"),
    )


def test_actor_footprint_uses_bounded_task_memory(spark):
    assert_flat_memory(spark, actor_footprint)
