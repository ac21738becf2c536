"""Token IDs stored as length-delimited binary records, with a separate offset index for shuffled reads.

Records use the little-endian framing below. Checksums are CRC-32, masked by rotating and adding a constant so that
checksums embedded in the data don't weaken them.

    uint64 length | uint32 checksum of the length | payload | uint32 checksum of the payload
    payload: uint8 bytes per token ID (2 or 4) | uint8 1 if there is a document ID | int64 document ID | token IDs
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from io import BufferedReader, BytesIO
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sharetide.llm import shards
from sharetide.llm.columns import sort_by_hash, text_or_empty
from sharetide.llm.encoding import Encoder
from sharetide.llm.words import chunk_bounds, configure_arrow_batch_size
from sharetide.operators.groups import number_rows
from sharetide.runtime import task_count

_HEADER_FORMAT = "<B?q"
_MASK_DELTA = 0xA282EAD8
_MAX_OPEN_FILES = 64


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return ((((crc >> 15) | (crc << 17)) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        4, "little"
    )


def frame_record(payload: bytes) -> bytes:
    length = len(payload).to_bytes(8, "little")
    return b"".join(
        (length, masked_checksum(length), payload, masked_checksum(payload))
    )


def read_record(stream: BinaryIO) -> tuple[int | None, np.ndarray]:
    """Read the next record's document ID and token IDs. The length prefix is verified before use."""
    payload = _verified(stream, int.from_bytes(_verified(stream, 8), "little"))
    width, has_id, doc_id = struct.unpack_from(_HEADER_FORMAT, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT)
    )


def _verified(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size or stream.read(4) != masked_checksum(data):
        raise shards.CorruptRecordError(
            "A token record is cut short or fails its checksum"
        )
    return data


def write_token_records(
    docs: DataFrame,
    out_dir: str,
    tokenizer_file: str,
    *,
    end_id: int,
    sort_by_id: bool = True,
    file_bytes: int = 512 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and write one record per row to the new folder ``out_dir``.

    Returns the manifest: each file's ``n_records``, ``n_bytes``, ``n_tokens`` and global ``first_token`` offset.
    Records are sorted by ID, nulls first, with ties broken by text hash; ``sort_by_id=False`` preserves the input
    order and avoids the shuffle. Null or empty texts produce only ``end_id``, long texts are never truncated,
    duplicate rows produce duplicate records, empty input produces an empty manifest, and other columns are ignored.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    folder = shards.resolve_new_folder(spark, out_dir)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    width = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else 4
    )
    # Python workers cache broadcast values across tasks, so the encoder and its word cache are reused too.
    worker_cache = spark.sparkContext.broadcast({"definition": tokenizer_json})
    eos_bytes = end_id.to_bytes(width, "little")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[shards.Record]:
        if "encoder" not in worker_cache.value:
            worker_cache.value["encoder"] = Encoder(worker_cache.value["definition"])
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_bounds(batch["text"])
        ):
            ids, offsets = worker_cache.value["encoder"].encode(chunk["text"])
            ids = ids.astype(f"<u{width}")
            offsets = offsets.tolist()
            for doc_id, start, stop in zip(
                chunk["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                header = struct.pack(
                    _HEADER_FORMAT, width, doc_id is not None, doc_id or 0
                )
                yield frame_record(header + ids[start:stop].tobytes() + eos_bytes), (
                    doc_id,
                    stop - start + 1,
                )
            pa.default_memory_pool().release_unused()

    df = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    if sort_by_id:
        # Break ties by source partition ID so that heavily duplicated rows can span several range partitions.
        sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
        tagged_df = df.withColumn("origin", F.spark_partition_id())
        df = tagged_df.repartitionByRange(
            task_count(spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)
    index = shards.write_shards(
        df,
        encode_partition,
        "doc_id long, n_tokens long",
        folder=folder,
        suffix=".tokens",
        file_bytes=file_bytes,
    )
    files_df = shards.build_manifest(
        index, F.sum("n_tokens").alias("n_tokens")
    ).withColumn("stream", F.lit(0))
    cumulative_df = number_rows(files_df, ["stream"], ["file"], accumulate="n_tokens")
    manifest = cumulative_df.withColumn(
        "first_token", F.col("running_total") - F.col("n_tokens")
    )
    manifest.drop("stream", "position", "running_total").write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_records(
    spark: SparkSession, path: str, *, packed: bool = False
) -> DataFrame:
    """Read and verify all shards, returning ``doc_id``, ``start`` (the record's global token offset) and ``ids``.

    ``ids`` is an array, or a single binary value of little-endian 32-bit integers if ``packed`` is set.
    """
    folder = shards.resolve_committed_folder(spark, path)

    def scan_files(files: Iterable[dict]) -> Iterator[tuple[int, tuple]]:
        for file in files:
            start = file["first_token"]
            with BufferedReader(
                shards.open_shard(folder, file["file"]), 1 << 20
            ) as stream:
                for _ in range(file["n_records"]):
                    doc_id, ids = read_record(stream)
                    yield 4 * len(ids), (doc_id, start, _serialize_ids(ids, packed))
                    start += len(ids)

    schema_ddl = f"doc_id long, start long, ids {_ids_type(packed)}"
    return shards.read_shards(
        shards.read_repartitioned_manifest(spark, folder), scan_files, schema_ddl
    )


def read_shuffled(
    spark: SparkSession, path: str, *, seed: int = 0, packed: bool = False
) -> DataFrame:
    """Read each record's ``doc_id`` and ``ids`` once, in an order set by ``seed``. Only the index is shuffled."""
    folder = shards.resolve_committed_folder(spark, path)

    def fetch_records(locations: Iterable[dict]) -> Iterator[tuple[int, tuple]]:
        open_cached = lru_cache(_MAX_OPEN_FILES)(partial(shards.open_shard, folder))
        for location in locations:
            doc_id, ids = read_record(
                BytesIO(
                    open_cached(location["file"]).read_at(
                        location["length"], location["offset"]
                    )
                )
            )
            yield 4 * len(ids), (doc_id, _serialize_ids(ids, packed))

    index = spark.read.parquet(f"{folder}/index").select("file", "offset", "length")
    shuffled_index = sort_by_hash(
        index.withColumn("turn", F.xxhash64(F.lit(seed), "file", "offset")), "turn"
    )
    return shards.read_shards(
        shuffled_index, fetch_records, f"doc_id long, ids {_ids_type(packed)}"
    )


def _ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _serialize_ids(ids: np.ndarray, packed: bool) -> bytes | np.ndarray:
    return ids.astype("<u4").tobytes() if packed else ids.astype(np.int32)
