"""Versioned Parquet storage with atomic commits on any file system that Spark supports.

Each write goes to a new folder and is committed by creating an empty marker file of the same name in ``_commits``.
A failed job leaves the previous version intact and can safely be rerun, and replayed micro-batches are detected by
batch ID. This module never deletes data: `list_superseded_folders` lists the folders a retention job can remove.
Concurrent writers to the same path are not supported.
"""

from __future__ import annotations

import json
import math
import re
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sharetide.conventions import Keys
from sharetide.operators.groups import join_lookup
from sharetide.runtime import run_concurrently, store_buckets, task_count

PARTITION = "_partition"

_FULL, _CHANGE = "full", "change"
_MOST_CHANGES = 16
_VERSION_NAME_PATTERN = re.compile(r"\d{10}-(full|change)-\w+-[0-9a-f]{8}")
_LAYOUT_FILE = "_layout.json"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _parse_version_number(name: str) -> int:
    return int(name.split("-")[0])


class _VersionStore:
    """Tracks the committed version folders under ``path``, named ``<number>-<kind>-<origin>-<attempt>``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files, _ = resolve_hadoop_path(spark, self.path)
        self.names = sorted(self.listing("_commits"))

    @property
    def exists(self) -> bool:
        return bool(self.names)

    def listing(self, folder: str = "") -> dict[str, Any]:
        """Return the ``FileStatus`` of each entry in ``folder`` (relative to the store path), keyed by name."""
        folder_path = self._hadoop_path(f"{self.path}/{folder}")
        entries = (
            self._files.listStatus(folder_path)
            if self._files.exists(folder_path)
            else []
        )
        return {entry.getPath().getName(): entry for entry in entries}

    @cached_property
    def _layout(self) -> dict | None:
        """Load the table-wide layout metadata from the latest version. Batch job runs have no layout."""
        layout_path = (
            self._hadoop_path(f"{self.path}/{self.names[-1]}/{_LAYOUT_FILE}")
            if self.exists
            else None
        )
        if layout_path is None or not self._files.exists(layout_path):
            return None
        stream = self._files.open(layout_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def live_folders(self) -> list[str]:
        """Return the version folders that make up the current snapshot, oldest first."""
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been committed under {self.path}")
        return [
            f"{self.path}/{name}"
            for name in (self._layout["layers"] if self._layout else self.names[-1:])
        ]

    def _is_replay(self, batch_id: int | None) -> bool:
        """Check whether ``batch_id`` matches the latest commit. Spark only ever replays the last micro-batch."""
        return (
            batch_id is not None
            and self.exists
            and self.names[-1].split("-")[2] == f"batch{batch_id}"
        )

    @contextmanager
    def committing(self, kind: str, batch_id: int | None = None) -> Iterator[str]:
        origin = "run" if batch_id is None else f"batch{batch_id}"
        name = f"{_parse_version_number(self.names[-1]) + 1 if self.exists else 1:010d}-{kind}-{origin}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        self._files.create(
            self._hadoop_path(f"{self.path}/_commits/{name}"), False
        ).close()
        self.names.append(name)


class _BucketedTable(_VersionStore):
    """A table stored as incremental layers, each hash-bucketed on the ``bucket_by`` columns.

    Buckets are read and compacted independently, so the cost of a batch scales with the buckets it affects. The first
    write fixes the bucket columns and bucket count, and readers load them from the layout metadata.
    """

    def __init__(self, spark: SparkSession, path: str, *, bucket_by: Keys = ()) -> None:
        super().__init__(spark, path)
        if self.exists and self._layout is None:
            raise ValueError(
                f"{self.path} holds something other than a bucketed table; start the job on a new folder"
            )
        n_buckets = store_buckets(spark) if bucket_by else 1
        self._layout = self._layout or {
            "by": list(bucket_by),
            "n_buckets": n_buckets,
            "schemas": {},
            "layers": {},
        }

    def _bucket(self) -> Column:
        columns = [F.col(name).cast("string") for name in self._layout["by"]]
        return F.pmod(
            F.xxhash64(F.lit(0), *columns), F.lit(self._layout["n_buckets"])
        ).alias("_bucket")

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` so that each partition maps to one bucket, and add the partition ID as `PARTITION`.

        Intended for stateful streaming micro-batches, which run without AQE. Their writes are not rebalanced, so every
        task would write a file to every bucket. With few buckets, each bucket is split across several tasks.
        """
        n_buckets = self._layout["n_buckets"]
        tasks_per_bucket = math.ceil(task_count(self.spark) / n_buckets)
        partition_id = self._bucket() * tasks_per_bucket + F.pmod(
            F.hash(F.lit(0), *self._layout["by"]), F.lit(tasks_per_bucket)
        )
        return rows.withColumn(PARTITION, partition_id.cast("int")).repartitionById(
            n_buckets * tasks_per_bucket, PARTITION
        )

    def _buckets(self, keys_df: DataFrame | None) -> set[int]:
        if keys_df is None or self._layout["n_buckets"] == 1:
            return set(range(self._layout["n_buckets"]))
        return {
            bucket for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        }

    def _piled_up(self) -> set[int]:
        layer_counts = Counter(
            bucket
            for layer in self._layout["layers"].values()
            for bucket in set().union(*layer.values())
        )
        return {
            bucket
            for bucket, n_layers in layer_counts.items()
            if n_layers > _MOST_CHANGES
        }

    def _commit(
        self,
        parts: Mapping[str, DataFrame],
        batch_id: int | None,
        overwrite_buckets: set[int] = frozenset(),
    ) -> None:
        """Commit ``parts`` as a new layer that supersedes all earlier layers in ``overwrite_buckets``."""
        pruned_layers = {
            name: {
                part: sorted(set(buckets) - overwrite_buckets)
                for part, buckets in layer.items()
            }
            for name, layer in self._layout["layers"].items()
        }
        layers = {
            name: layer for name, layer in pruned_layers.items() if any(layer.values())
        }
        schemas = self._layout["schemas"] | {
            part: df.schema.jsonValue() for part, df in parts.items()
        }
        with self.committing(
            _FULL if overwrite_buckets else _CHANGE, batch_id
        ) as folder:
            writes = [
                partial(self._write, df, f"{folder}/{part}")
                for part, df in parts.items()
            ]
            layers[folder.rpartition("/")[2]] = dict(
                zip(parts, run_concurrently(self.spark, *writes), strict=True)
            )
            layout = self._layout | {"schemas": schemas, "layers": layers}
            stream = self._files.create(
                self._hadoop_path(f"{folder}/{_LAYOUT_FILE}"), False
            )
            stream.write(json.dumps(layout).encode())
            stream.close()
        self._layout = layout

    def _write(self, rows: DataFrame, folder: str) -> list[int]:
        """Write rows by bucket and return the non-empty bucket IDs. Rebalancing splits skewed buckets across tasks."""
        bucketed_df = rows.select("*", self._bucket())
        rebalanced_df = (
            bucketed_df.hint("rebalance", "_bucket")
            if self._layout["by"]
            else bucketed_df
        )
        rebalanced_df.write.partitionBy("_bucket").parquet(folder)
        names = self.listing(folder.removeprefix(self.path))
        return [
            int(name.removeprefix("_bucket="))
            for name in names
            if name.startswith("_bucket=")
        ]

    def _scan(
        self, part: str, buckets: set[int], folders: list[str] | None = None
    ) -> DataFrame:
        """Read ``buckets`` of ``part`` from ``folders`` (default: all layers), adding the version as ``_layer``."""
        paths = [
            f"{folder}/{part}/_bucket={bucket}"
            for folder in folders or self.live_folders()
            for bucket in buckets.intersection(
                self._layout["layers"][folder.rpartition("/")[2]].get(part, ())
            )
        ]
        df = self.spark.read.schema(
            StructType.fromJson(self._layout["schemas"][part])
        ).parquet(*paths)
        return df.withColumn(
            "_layer",
            F.left(F.substring_index("_metadata.file_path", "/", -4), F.lit(10)),
        )


class AppendLog(_BucketedTable):
    """An append-only table.

    For a frequently read log, pass a compaction function as ``fold`` to reduce the rows to those still needed. Once a
    bucket exceeds the layer threshold, its layers are replaced by a single compacted version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        *,
        bucket_by: Keys = (),
    ) -> None:
        super().__init__(spark, path, bucket_by=bucket_by)
        self._fold = fold

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``rows`` and read them back from storage. The write is skipped for a replayed micro-batch."""
        if not self._is_replay(batch_id):
            if self._fold and (buckets_to_compact := self._piled_up()):
                self._commit(
                    {
                        "rows": self._fold(
                            self._scan("rows", buckets_to_compact).drop("_layer")
                        )
                    },
                    None,
                    buckets_to_compact,
                )
            self._commit({"rows": rows}, batch_id)
        return self._scan("rows", self._buckets(None), self.live_folders()[-1:]).drop(
            "_layer"
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the buckets that the rows of ``keys_df`` hash to."""
        return self._scan("rows", self._buckets(keys_df)).drop("_layer")


class KeyedTable(_BucketedTable):
    """A merge-on-read table that supports upserts and deletes by key without rewriting other rows.

    The key must include the ``bucket_by`` columns.
    """

    def overwrite(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the whole table with ``rows``."""
        self._commit({"rows": rows}, batch_id, self._buckets(None))

    def replace(
        self, keys_df: DataFrame, rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Replace all rows matching ``keys_df`` with ``rows``. A replayed micro-batch is a no-op.

        Keys with no replacement rows are deleted. Buckets that exceed the layer threshold are compacted.
        """
        if self._is_replay(batch_id):
            return
        if not self.exists:
            self.overwrite(rows, batch_id)
            return
        self._commit({"keys": keys_df, "rows": rows}, batch_id)
        if buckets_to_compact := self._piled_up():
            self._commit(
                {"rows": self._current(buckets_to_compact)},
                batch_id,
                buckets_to_compact,
            )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the buckets that the rows of ``keys_df`` hash to."""
        return self._current(self._buckets(keys_df))

    def _current(self, buckets: set[int]) -> DataFrame:
        df = self._scan("rows", buckets)
        if not any(
            buckets.intersection(layer.get("keys", ()))
            for layer in self._layout["layers"].values()
        ):
            return df.drop("_layer")
        replaced_keys_df = self._scan("keys", buckets)
        join_keys = replaced_keys_df.columns[:-1]
        df = join_lookup(
            df,
            replaced_keys_df.groupBy(*join_keys).agg(F.max("_layer").alias("_newest")),
            join_keys,
            "left",
        )
        return df.filter(F.col("_layer") == F.coalesce("_newest", "_layer")).drop(
            "_layer", "_newest"
        )


class Run:
    """The output tables of one batch job run, each stored as a Parquet folder under ``folder``.

    ``constants`` defines constant-valued columns, which are dropped before writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        constants: Mapping[str, Column] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._constants = dict(constants or {})

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table and read it back so that downstream steps don't recompute it."""
        output_df = rows.drop(*self._constants)
        output_df.write.parquet(self.path(name))
        reloaded_df = self.spark.read.schema(output_df.schema).parquet(self.path(name))
        return (
            reloaded_df.withColumns(self._constants).select(rows.columns)
            if self._constants
            else reloaded_df
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently using `write`."""
        written_dfs = run_concurrently(
            self.spark, *[partial(self.write, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, written_dfs, strict=True))


@contextmanager
def publishing(
    spark: SparkSession, out_dir: str, constants: Mapping[str, Column] | None = None
) -> Iterator[Run]:
    """Yield a new run under ``out_dir`` that atomically replaces the previous run if the block succeeds."""
    with _VersionStore(spark, out_dir).committing(_FULL) as folder:
        yield Run(spark, folder, constants)


def current_run(spark: SparkSession, out_dir: str) -> Run:
    """Return the latest committed run under ``out_dir``."""
    return Run(spark, _VersionStore(spark, out_dir).live_folders()[-1])


def list_superseded_folders(
    spark: SparkSession, path: str, *, abandoned_after_hours: float = 72
) -> list[str]:
    """List the version folders under an output or table path that new readers don't use, including failed attempts.

    An attempt counts as failed once a later one is committed or it has been unmodified for ``abandoned_after_hours``.
    """
    versions = _VersionStore(spark, path)
    live_folders, latest_version = (
        (versions.live_folders(), _parse_version_number(versions.names[-1]))
        if versions.exists
        else ([], 0)
    )
    cutoff_ms = 1000 * (time.time() - 3600 * abandoned_after_hours)
    candidate_folders = [
        f"{versions.path}/{name}"
        for name, status in versions.listing().items()
        if _VERSION_NAME_PATTERN.fullmatch(name)
        and (
            _parse_version_number(name) <= latest_version
            or status.getModificationTime() <= cutoff_ms
        )
    ]
    return sorted(set(candidate_folders).difference(live_folders))
