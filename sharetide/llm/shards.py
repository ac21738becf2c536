"""Sharded record files written directly by tasks, on any file system accessible to both PyArrow and Spark.

``records/`` holds the shards, ``index/`` the location of every record, and ``manifest/`` one row per shard. A shard is
renamed to its final name only when complete. That name includes a content digest, so two task attempts either produce
the same file or write to different paths. Readers see only the files in the manifest, which is written last.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sharetide.runtime import task_count
from sharetide.sources.store import resolve_hadoop_path

# A serialized record and the values of its additional index columns.
Record = tuple[bytes, tuple]

_LOCATION_SCHEMA = "file string, sha256 string, offset long, length long"
_MAX_RECORDS_PER_FILE = 500_000
_BATCH_BYTES = 4 << 20


class CorruptRecordError(ValueError):
    """A stored record is cut short or fails its checksum."""


def resolve_new_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which must not exist yet."""
    uri, exists = _resolve(spark, path)
    if exists:
        raise FileExistsError(f"{uri} already exists")
    return uri


def resolve_committed_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which must contain a committed manifest."""
    if not _resolve(spark, f"{path}/manifest/_SUCCESS")[1]:
        raise FileNotFoundError(f"{path} has no complete manifest")
    return _resolve(spark, path)[0]


def _resolve(spark: SparkSession, path: str) -> tuple[str, bool]:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString(), fs.exists(hadoop_path)


def _records_folder(folder: str) -> tuple[FileSystem, str]:
    # Hadoop leaves these characters unescaped when converting a path to a string.
    escaped = folder.translate({ord(char): f"%{ord(char):02X}" for char in "% #?"})
    return FileSystem.from_uri(f"{escaped}/records")


def open_shard(folder: str, name: str) -> pa.NativeFile:
    fs, path = _records_folder(folder)
    return fs.open_input_file(f"{path}/{name}")


def write_shards(
    df: DataFrame,
    serialize: Callable[[Iterator[pa.RecordBatch]], Iterator[Record]],
    index_columns: str,
    *,
    folder: str,
    suffix: str,
    file_bytes: int,
) -> DataFrame:
    """Convert each partition to records with ``serialize``, write them as shards and return the stored index.

    File names sort in row order. A file exceeds ``file_bytes`` only if it holds a single oversized record.
    """
    schema = StructType.fromDDL(f"{_LOCATION_SCHEMA}, {index_columns}")
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = f"part-{TaskContext.get().partitionId():07d}"
        for entries in _roll_files(
            serialize(batches), folder, prefix, suffix, file_bytes
        ):
            yield _to_record_batch(entries, arrow_schema)

    df.mapInArrow(write_partition, schema).write.parquet(f"{folder}/index")
    return df.sparkSession.read.schema(schema).parquet(f"{folder}/index")


def _roll_files(
    records: Iterator[Record], folder: str, prefix: str, suffix: str, max_bytes: int
) -> Iterator[list[tuple]]:
    fs, path = _records_folder(folder)
    pending = next(records, None)
    for file_index in count():
        if pending is None:
            return
        fs.create_dir(path)
        temp_path = f"{path}/.{prefix}-{uuid.uuid4().hex}.open"
        entries, size, digest = [], 0, hashlib.sha256()
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as out:
            while (
                pending
                and len(entries) < _MAX_RECORDS_PER_FILE
                and (not size or size + len(pending[0]) <= max_bytes)
            ):
                data, index_values = pending
                out.write(data)
                digest.update(data)
                entries.append((size, len(data), *index_values))
                size += len(data)
                pending = next(records, None)
        sha256 = digest.hexdigest()
        name = f"{prefix}-{file_index:06d}-{sha256[:12]}{suffix}"
        fs.move(temp_path, f"{path}/{name}")
        yield [(name, sha256, *entry) for entry in entries]


def build_manifest(index: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate the index to one row per file: name, digest, ``n_records``, ``n_bytes`` and extra ``aggregates``."""
    return index.groupBy("file", "sha256").agg(
        F.count("*").alias("n_records"), F.sum("length").alias("n_bytes"), *aggregates
    )


def read_repartitioned_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest and repartition it for parallelism, since each small row represents a large file."""
    return spark.read.parquet(f"{folder}/manifest").repartition(task_count(spark))


def read_shards(
    locations: DataFrame,
    read_records: Callable[[Iterable[dict]], Iterator[tuple[int, tuple]]],
    schema_ddl: str,
) -> DataFrame:
    """Load the records for manifest or index rows. ``read_records`` yields (byte size, row matching ``schema_ddl``)."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for size, row in read_records(
            location for batch in batches for location in batch.to_pylist()
        ):
            buffer.append(row)
            n_bytes += size
            if n_bytes >= _BATCH_BYTES:
                yield _to_record_batch(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield _to_record_batch(buffer, arrow_schema)

    return locations.mapInArrow(read_partition, schema)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows, strict=True)], schema=schema
    )
