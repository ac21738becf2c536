"""Tests for atomic commits, failed and replayed writes, and shared folder resolution."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from sharetide.runtime import CHECKPOINT_DIR, checkpoint, scratch_folder, shared_folder
from sharetide.sources.store import (
    KeyedTable,
    AppendLog,
    current_run,
    publishing,
    list_superseded_folders,
)
from tests.compare import assert_same_rows
from tests.panels import make_df, settings

SCHEMA = "key string, value int"


def test_run_atomically_replaces_previous_run_only_on_success(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        current_run(spark, tmp_path)
    with publishing(spark, tmp_path) as first:
        first.write_all({"kept": spark.range(1), "dropped": spark.range(1)})
    with publishing(spark, tmp_path) as second:
        second.write("kept", spark.range(2))
    with pytest.raises(InterruptedError), publishing(spark, tmp_path) as third:
        third.write("kept", spark.range(3))
        raise InterruptedError

    run = current_run(spark, tmp_path)
    assert run.read("kept").count() == 2
    assert not Path(run.path("dropped")).exists()
    assert list_superseded_folders(spark, tmp_path) == [first.folder]
    assert list_superseded_folders(spark, tmp_path, abandoned_after_hours=0) == [
        first.folder,
        third.folder,
    ]
    with publishing(spark, tmp_path) as fourth:
        fourth.write("kept", spark.range(4))
    assert list_superseded_folders(spark, tmp_path) == [
        first.folder,
        second.folder,
        third.folder,
    ]


def test_keyed_table_rejects_folder_with_other_output(spark, tmp_path):
    with publishing(spark, tmp_path) as run:
        run.write("rows", spark.range(1))
    with pytest.raises(ValueError, match="new folder"):
        KeyedTable(spark, tmp_path)


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    for batch_id in (0, 1, 1):
        assert AppendLog(spark, tmp_path).append(
            spark.range(batch_id, batch_id + 1), batch_id
        ).collect() == [(batch_id,)]
    assert_same_rows(AppendLog(spark, tmp_path).read(), [(0,), (1,)])


def test_log_compaction_preserves_last_batch(spark, tmp_path):
    for batch_id in [*range(18), 17]:
        log = AppendLog(spark, tmp_path, fold=lambda df: df.distinct())
        batch_df = log.append(
            spark.range(batch_id % 2, batch_id % 2 + 1, 1, 1), batch_id
        )
    assert (len(log.live_folders()), batch_df.collect()) == (2, [(1,)])
    assert_same_rows(log.read(), [(0,), (1,), (1,)])


def test_replacing_keys_does_not_rewrite_other_rows(spark, tmp_path):
    table = KeyedTable(spark, tmp_path)
    table.overwrite(
        make_df(spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)], SCHEMA)
    )
    table.replace(
        make_df(spark, [("a",), ("b",), (None,)], "key string"),
        make_df(spark, [("a", 6), (None, 7)], SCHEMA),
    )
    assert_same_rows(
        KeyedTable(spark, tmp_path).read(), [("a", 6), ("c", 4), (None, 7)]
    )
    assert spark.read.parquet(f"{table.live_folders()[-1]}/rows").count() == 2

    table.replace(
        make_df(spark, [("a",), ("b",)], "key string"),
        make_df(spark, [("b", 8)], SCHEMA),
    )
    assert_same_rows(table.read(), [("b", 8), ("c", 4), (None, 7)])


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    df = make_df(spark, [("a", 1)], SCHEMA)
    KeyedTable(spark, tmp_path).overwrite(df)
    with pytest.raises(SparkRuntimeException):
        KeyedTable(spark, tmp_path).replace(
            df[["key"]], df.withColumn("value", F.raise_error("lost").cast("int"))
        )
    assert_same_rows(KeyedTable(spark, tmp_path).read(), df)


def test_accumulated_changes_are_compacted_into_one_version(spark, tmp_path):
    table, expected = KeyedTable(spark, tmp_path), {}
    for batch_id in range(19):
        expected[str(batch_id % 7)] = batch_id
        batch_df = make_df(spark, [(str(batch_id % 7), batch_id)], SCHEMA)
        table.replace(batch_df.select("key"), batch_df, batch_id)
        table.replace(batch_df.select("key"), batch_df.limit(0), batch_id)
    assert len(table.live_folders()) == 3
    assert_same_rows(KeyedTable(spark, tmp_path).read(), expected.items())


def test_compaction_rewrites_only_changed_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("sharetide.sources.store._MOST_CHANGES", 2)
    table = KeyedTable(spark, tmp_path, bucket_by=["key"])
    table.overwrite(make_df(spark, [(str(key), 0) for key in range(40)], SCHEMA))
    original_files = set(table.read().inputFiles())
    keys_df = make_df(spark, [("7",)], "key string")
    for value in (1, 2):
        table.replace(keys_df, make_df(spark, [("7", value)], SCHEMA))
    reopened = KeyedTable(spark, tmp_path)
    assert (
        len(original_files - set(reopened.read().inputFiles()))
        == len(reopened.read(keys_df).inputFiles())
        == 1
        < len(original_files)
    )
    assert_same_rows(reopened.read(), [(str(key), 2 * (key == 7)) for key in range(40)])
    assert len(list_superseded_folders(spark, tmp_path)) == 2


def test_scratch_output_uses_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_DIR: tmp_path}):
            assert scratch_folder(spark, "job").startswith(f"{tmp_path}/")
            checkpointed_df = checkpoint(spark.range(3))
            assert any(tmp_path.rglob("part-*"))
            assert checkpointed_df.count() == 3


def test_cluster_does_not_fall_back_to_local_folder():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(cluster_session)
