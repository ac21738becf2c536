"""Write and read pages as deterministic WARC 1.1 archives, whose bytes depend only on the input rows and arguments.

Each record is a separate gzip member, so the offsets in the index allow random access. Headers, record ids and digests
are derived from the rows. Two extension fields store the page ids of a record and of the record that it revisits.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from io import BufferedReader
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetide.llm import shards
from sharetide.llm.columns import count_at_most, text_or_empty
from sharetide.llm.staging import stage
from sharetide.llm.words import configure_arrow_batch_size
from sharetide.operators.groups import join_lookup
from sharetide.runtime import task_count

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FALLBACK_URL = "about:blank"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_PATTERN = re.compile(r"[\x00-\x20\x7F]")
_HEADER_BYTES = 600
_KEYS_SAMPLED_PER_RANGE = 64
_MAX_SAMPLED_KEYS = 1_000_000
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, file string"
)


def write_warc(
    pages: DataFrame,
    out_dir: str,
    *,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    file_bytes: int = 1_000_000_000,
    n_ranges: int | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row, sorted by page id, to the new folder ``out_dir``, and return the manifest.

    Rows are range-partitioned by id into ``n_ranges`` ranges of similar byte size, by default one per shuffle
    partition. One task writes each range, rolling over to a new file before exceeding ``file_bytes`` compressed bytes.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id, then URL, is the
    ``response`` and all others, including duplicates of that row, are ``revisit`` records. Null html becomes an empty
    payload, a null id sorts first and is omitted from the header, a null or empty URL is written as ``about:blank``,
    and spaces and control characters in a URL are percent-encoded. Payloads are never truncated. Empty input produces
    an empty manifest; other columns are ignored.
    """
    spark = pages.sparkSession
    configure_arrow_batch_size(spark)
    folder = shards.resolve_new_folder(spark, out_dir)
    n_ranges = n_ranges or task_count(spark)
    keyed_pages = (
        pages.select(
            F.col(id_col).cast("long").alias("page_id"),
            text_or_empty(url_col).alias("url"),
            text_or_empty(html_col).cast("binary").alias("payload"),
        )
        .withColumns(
            {
                "size": F.length("payload").cast("long"),
                "content": F.unhex(F.sha2("payload", 256)),
            }
        )
        .withColumn(
            "key",
            F.struct("page_id", F.xxhash64("page_id", "url", "content").alias("hash")),
        )
    )
    page_ref = F.struct("page_id", "url")
    metadata = stage(keyed_pages.drop("payload"), "warc-summary")
    by_content = metadata.rows.filter(F.col("size") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = (
        by_content.agg(F.max(page_ref).alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    originals = stage(originals, "warc-originals").lookup

    has_payload = F.col("original").isNull() | page_ref.eqNullSafe(F.col("original"))
    record_bytes = F.when(has_payload, F.col("size")).otherwise(0) + _HEADER_BYTES
    bounds = _range_bounds(
        join_lookup(metadata.rows, originals, ["content"], "left"),
        record_bytes,
        n_ranges,
    )
    metadata.discard()
    records = (
        join_lookup(keyed_pages, originals, ["content"], "left")
        .withColumns(
            {
                "sha1": F.unhex(F.sha1("payload")),
                "payload": F.when(has_payload, F.col("payload")),
            }
        )
        .select(
            "key",
            "url",
            "size",
            "sha1",
            "original",
            "payload",
            _range_partition_id(bounds).alias("range"),
        )
        .repartitionById(n_ranges, "range")
        .sortWithinPartitions("key.page_id", "key.hash", "url", "sha1")
        .select("key.page_id", "url", "sha1", "size", "original", "payload")
    )

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[shards.Record]:
        return _render_records(
            (row for batch in batches for row in batch.to_pylist()), captured_at
        )

    index_schema = "page_id long, url string, record_type string"
    index = shards.write_shards(
        records,
        render,
        index_schema,
        folder=folder,
        suffix=".warc.gz",
        file_bytes=file_bytes,
    )
    shards.build_manifest(index).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _range_bounds(df: DataFrame, record_bytes: Column, n_ranges: int) -> list[dict]:
    """Return boundary keys that split the rows into ranges of similar byte size.

    Spark's own range sampling depends on how the input is partitioned. This samples deterministically by row hash
    instead, with probability proportional to record size.
    """
    priority = F.shiftrightunsigned("key.hash", 11) / record_bytes
    n_keys = min(n_ranges * _KEYS_SAMPLED_PER_RANGE, _MAX_SAMPLED_KEYS)
    total_bytes = df.agg(F.sum(record_bytes)).first()[0] or 1
    sample = (
        df.filter(priority < n_keys / total_bytes * 2.0**53).select("key.*").distinct()
    )
    keys = sample.orderBy("page_id", "hash").toArrow()
    split_indices = sorted(
        {len(keys) * i // n_ranges for i in range(1, n_ranges)} - {0}
    )
    return keys.take(pa.array(split_indices, pa.int64())).to_pylist()


def _range_partition_id(bounds: list[dict]) -> Column:
    bounds_array = F.from_json(
        F.lit(json.dumps(bounds)), "array<struct<page_id long, hash long>>"
    )
    return count_at_most(bounds_array, F.col("key"))


def _render_records(rows: Iterable[dict], captured_at: str) -> Iterator[shards.Record]:
    previous_key, duplicate_index = None, 0
    for row in rows:
        key = (row["page_id"], row["url"], row["sha1"])
        previous_key, duplicate_index = key, (
            duplicate_index + 1 if key == previous_key else 0
        )
        original = (
            row["original"] if row["payload"] is None or duplicate_index else None
        )
        block = _HTTP_HEADER_TEMPLATE % row["size"] + (
            b"" if original else row["payload"]
        )
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": _record_id(
                row, row["sha1"], duplicate_index, captured_at
            ),
            "WARC-Date": captured_at,
            "WARC-Target-URI": _target_uri(row["url"]),
            "WARC-Page-ID": row["page_id"],
            "WARC-Payload-Digest": _format_digest(row["sha1"]),
            "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        if original:
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(original, row["sha1"], 0, captured_at),
                "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
                "WARC-Refers-To-Date": captured_at,
                "WARC-Refers-To-Page-ID": original["page_id"],
            }
        header = "".join(
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        )
        record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)
        yield zlib.compress(record, 6, wbits=31), (
            row["page_id"],
            row["url"],
            fields["WARC-Type"],
        )


def _record_id(page: dict, sha1: bytes, duplicate_index: int, captured_at: str) -> str:
    name = (
        f"{captured_at} {page['page_id']} {sha1.hex()} {duplicate_index} {page['url']}"
    )
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(url: str) -> str:
    return (
        _UNSAFE_HEADER_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", url)
        or _FALLBACK_URL
    )


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives that `write_warc` committed under ``path``, verify their digests and return one row per record.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload. A revisit record has a null
    ``payload`` and the page id of its response in ``refers_to``.
    """
    folder = shards.resolve_committed_folder(spark, path)

    def scan_files(files: Iterable[dict]) -> Iterator[tuple[int, tuple]]:
        for file in files:
            with BufferedReader(
                shards.open_shard(folder, file["file"]), 1 << 20
            ) as raw, gzip.open(raw) as stream:
                for _ in range(file["n_records"]):
                    fields, block = _read_record(stream)
                    yield _HEADER_BYTES + len(block), (
                        *_record_to_row(fields, block),
                        file["file"],
                    )

    return shards.read_shards(
        shards.read_repartitioned_manifest(spark, folder), scan_files, _RECORD_SCHEMA
    )


def _read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    if not stream.readline().startswith(b"WARC/"):
        raise shards.CorruptRecordError(
            "An archive has fewer records than its manifest says"
        )
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    block = stream.read(int(fields["Content-Length"]))
    if (
        stream.read(4) != b"\r\n\r\n"
        or _format_digest(hashlib.sha1(block).digest()) != fields["WARC-Block-Digest"]
    ):
        raise shards.CorruptRecordError(
            f"The block of {fields['WARC-Record-ID']} doesn't match its digest"
        )
    return fields, block


def _record_to_row(fields: dict[str, str], block: bytes) -> tuple:
    http_header, _, payload = block.partition(b"\r\n\r\n")
    record_type = fields["WARC-Type"]
    record_id = fields["WARC-Record-ID"]
    digest = fields["WARC-Payload-Digest"]
    if (
        record_type == "response"
        and _format_digest(hashlib.sha1(payload).digest()) != digest
    ):
        raise shards.CorruptRecordError(
            f"The payload of {record_id} doesn't match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    size = int(http_header.rpartition(b"Content-Length: ")[2])
    body = payload if record_type == "response" else None
    return (
        page_id,
        fields["WARC-Target-URI"],
        record_type,
        record_id,
        refers_to,
        size,
        digest.removeprefix("sha1:"),
        body,
    )
