"""Check that the skew-handling helpers match standard Spark operations and distribute work across tasks."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharetide.kernels.blocks import with_group_keys
from sharetide.operators.groups import (
    join_lookup,
    join_lookup_salted,
    apply_per_group,
    materialize_lookup,
    number_rows,
    split_by_size,
    top_n_per_group,
)
from sharetide.queries import attribution, structure, trend
from sharetide.runtime import ROWS_PER_TASK
from tests.compare import assert_same_rows
from tests.panels import make_df, settings

ORDER = ["figure", "name"]


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def lopsided(spark) -> DataFrame:
    """Return a skewed DataFrame where half the rows have a null key and most of those are identical."""
    return spark.range(0, 3000, 1, 8).selectExpr(
        "if(id % 2 = 0, NULL, id % 199) AS market",
        "if(id % 2 = 0 AND id % 5 > 0, 7, nullif(id % 11, 0)) AS figure",
        "if(id % 2 = 0 AND id % 5 > 0, 'copy', md5(string(id))) AS name",
    )


@pytest.mark.parametrize("limit", [5, 100, 10_000])
def test_number_rows_matches_window_for_any_split_threshold(spark, lopsided, limit):
    window = (
        Window.partitionBy("market")
        .orderBy(*ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    expected = lopsided.select(
        "*",
        F.row_number().over(window),
        F.coalesce(F.sum("figure").over(window), F.lit(0)),
    )
    with settings(spark, {ROWS_PER_TASK: limit}):
        assert_same_rows(
            number_rows(lopsided, ["market"], ORDER, accumulate="figure"), expected
        )


def test_number_rows_spreads_duplicates_across_partitions(spark, lopsided):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, {ROWS_PER_TASK: 100, **shuffle_conf}):
        partition_sizes = (
            number_rows(lopsided, ["market"], ORDER)
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert partition_sizes.agg(F.max("count")).first()[0] < 300


@pytest.mark.parametrize("n", [0, 3, 1200])
def test_top_n_per_group(lopsided, n):
    ranked = lopsided.withColumn(
        "position", F.row_number().over(Window.partitionBy("market").orderBy(*ORDER))
    )
    assert_same_rows(
        top_n_per_group(lopsided, ["market"], ORDER, n),
        ranked.filter(F.col("position") <= n),
    )


def test_split_by_size_preserves_all_rows(lopsided):
    small, large = split_by_size(lopsided, ["market"], 100)
    assert (small.count(), large.filter("market IS NULL").count(), large.count()) == (
        1500,
        1500,
        1500,
    )
    assert split_by_size(lopsided, ["market"], 1500)[1] is None


def test_apply_per_group_keeps_groups_intact_across_arrow_batches(spark, lopsided):
    keys = ["market", "figure"]
    expected = lopsided.groupBy("market", "figure").count()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        counts = apply_per_group(
            lopsided,
            keys,
            lambda group: with_group_keys(group, keys, {"count": [len(group)]}),
            expected.schema,
        )
        assert_same_rows(counts, expected)


def test_join_lookup_matches_null_keys_and_mixed_integer_types(spark):
    df = make_df(spark, [(1,), (None,), (2**40,)], "market bigint")
    lookup = make_df(spark, [(1, "one"), (None, "none")], "market int, name string")
    assert_same_rows(
        join_lookup(df, lookup, ["market"], "left"),
        [(1, "one"), (None, "none"), (2**40, None)],
    )
    assert_same_rows(join_lookup(lookup, df, ["market"], "semi"), lookup)


def test_aqe_splits_skewed_key_in_consecutive_joins_to_aggregates(spark, lopsided):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    with settings(spark, skew_join_conf):
        with_counts = join_lookup(
            lopsided, lopsided.groupBy("market").count(), ["market"]
        )
        joined = join_lookup(
            with_counts,
            lopsided.groupBy("market").agg(F.sum("figure").alias("total")),
            ["market"],
        )
        assert len(joined.collect()) == 3000
        final_plan = get_query_plan(joined).partition("Initial Plan")[0]
        assert final_plan.count("skew=true") == 2


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_spreads_duplicates_without_aqe(spark, lopsided, how):
    lookup = make_df(
        spark,
        [(3, "three"), (4, "four") if how == "anti" else (None, "hot")],
        "market bigint, tag string",
    )
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(
        spark, {ROWS_PER_TASK: 150, "spark.sql.shuffle.partitions": 32, **no_aqe_conf}
    ):
        joined = join_lookup_salted(lopsided, lookup, ["market"], how)
        assert_same_rows(joined, join_lookup(lopsided, lookup, ["market"], how))
        assert (
            joined.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 600
        )


@pytest.mark.usefixtures("tight_limits")
def test_only_small_lookups_are_broadcast(lopsided):
    sizes = lopsided.groupBy("market").count()
    assert "Broadcast" in get_query_plan(
        join_lookup(
            lopsided, materialize_lookup(sizes.filter("market < 6")), ["market"]
        )
    )
    assert "Broadcast" not in get_query_plan(
        join_lookup(
            lopsided, materialize_lookup(sizes.filter("market < 7")), ["market"]
        )
    )


def test_top_n_limits_are_applied_before_shuffle(spark, small_dir):
    assert "row_number(), 8, Partial" in get_query_plan(
        structure.concentration(spark, small_dir)
    )
    assert "row_number(), 12, Partial" in get_query_plan(
        attribution.share_tiles(spark, small_dir)
    )
    assert "TakeOrderedAndProject" in get_query_plan(
        attribution.top_gainers(spark, small_dir)
    )


def test_filters_and_projections_are_pushed_down(spark, small_dir):
    assert "PushedFilters: [In(quarter, [2021Q4,2022Q4])]" in get_query_plan(
        attribution.gainers_decliners(spark, small_dir)
    )
    assert "ReadSchema: struct<market_id:bigint,quarter:string,sub" in get_query_plan(
        trend.momentum(spark, small_dir)
    )
