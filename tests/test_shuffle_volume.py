"""Tests that jobs avoid unnecessary shuffles of large tables."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from sharetide.operators.groups import join_lookup, materialize_lookup
from sharetide.operators.sieve import only_keys, without_keys
from sharetide.plans.maintenance import refresh_market_metrics
from sharetide.runtime import BROADCAST_ROWS
from sharetide.streaming.revisions import maintain_concentration
from tests.compare import assert_same_rows
from tests.panels import settings
from tests.usage import make_large_panel, collect_job_metrics

N_ROWS = 100_000
LOW_BROADCAST_CONF = {BROADCAST_ROWS: 20, "spark.sql.autoBroadcastJoinThreshold": -1}


def restatements(panel: DataFrame) -> DataFrame:
    metadata_exprs = (
        "1L AS update_id",
        "false AS withdrawn",
        "timestamp_ntz '2023-01-01' AS published_at",
    )
    return panel.filter("subscribers < 10").selectExpr("*", *metadata_exprs)


@pytest.mark.parametrize("broadcast_rows", [1, 100])
@pytest.mark.parametrize(("sift", "how"), [(only_keys, "semi"), (without_keys, "anti")])
def test_key_filtering_matches_join_even_when_filter_is_saturated(
    spark, sift, how, broadcast_rows
):
    df = spark.range(9_000).selectExpr(
        "nullif(id % 4000, 7) AS key", "id % 2 AS figure"
    )
    keys_df = spark.range(0, 6_000, 3).selectExpr("int(nullif(id, 9)) AS key")
    with settings(spark, {BROADCAST_ROWS: broadcast_rows}):
        assert_same_rows(
            sift(df, materialize_lookup(keys_df), ["key"]),
            join_lookup(df, keys_df, ["key"], how),
        )


def test_refresh_shuffles_panel_only_on_write(spark, tmp_path):
    panel = make_large_panel(spark, N_ROWS)
    with settings(spark, LOW_BROADCAST_CONF):
        metrics = collect_job_metrics(
            spark, lambda: refresh_market_metrics(panel, restatements(panel), tmp_path)
        )
    assert N_ROWS <= metrics.shuffled_rows < 1.3 * N_ROWS


def test_streaming_concentration_shuffles_panel_only_on_write(spark, tmp_path):
    panel = make_large_panel(spark, N_ROWS)
    feed_path = str(tmp_path / "feed")
    restatements(panel).write.parquet(feed_path)
    updates = spark.readStream.schema(restatements(panel).schema).parquet(feed_path)
    with settings(spark, LOW_BROADCAST_CONF):
        metrics = collect_job_metrics(
            spark,
            lambda: maintain_concentration(panel, updates, tmp_path / "job").result(),
        )
    assert N_ROWS <= metrics.shuffled_rows < 1.3 * N_ROWS
