"""Test that WARC archives round-trip exactly and can be read with a standard gzip reader."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from sharetide.llm import queries
from sharetide.llm.warc import read_warc, write_warc
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, random_text

SCHEMA = "page_id long, url string, html string"
PAGES = [
    (i, f"https://example.org/{i}", f"<p>{random_text(i % 150, 60)}</p>")
    for i in range(200)
]


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def read_archives(archive_dir: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes()
        for file in sorted((archive_dir / "records").iterdir())
    }


@pytest.mark.usefixtures("tight_limits")
def test_edge_case_rows_round_trip(spark, tmp_path):
    # Synthetic inputs include a payload that looks like a WARC record and a URL containing a line break.
    nested_record = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    large_payload = "x" * 5_000_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "a b\r\nWARC-Type: x", nested_record),
        (None, "n", "same"),
        (4, "u", large_payload),
    ]
    write_warc(
        documents(spark, [*rows, *[(7, "r", "same")] * 3, (6, "s", "same")], SCHEMA),
        tmp_path / "out",
    )
    records_df = read_warc(spark, tmp_path / "out")
    assert records_df.select("record_id").distinct().count() == 9
    revisit_fields = ("revisit", 7, 4, digest("same"), None)
    expected = [
        (1, "about:blank", "revisit", 2, 0, digest(""), None),
        (2, "about:blank", "response", None, 0, digest(""), b""),
        (
            3,
            "a%20b%0D%0AWARC-Type:%20x",
            "response",
            None,
            len(nested_record) + 1,
            digest(nested_record),
            nested_record.encode(),
        ),
        (
            4,
            "u",
            "response",
            None,
            len(large_payload),
            digest(large_payload),
            large_payload.encode(),
        ),
        (7, "r", "response", None, 4, digest("same"), b"same"),
        *[
            (page_id, url, *revisit_fields)
            for page_id, url in [(None, "n"), (6, "s"), (7, "r"), (7, "r")]
        ],
    ]
    assert_same_rows(records_df.drop("record_id", "file"), expected)


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path
):
    pages_df = documents(spark, PAGES, SCHEMA)
    manifest = write_warc(
        pages_df, tmp_path / "one", file_bytes=9_000, n_ranges=5
    ).collect()
    write_warc(
        pages_df.orderBy("html").repartition(7),
        tmp_path / "two",
        file_bytes=9_000,
        n_ranges=5,
    )
    files = read_archives(tmp_path / "one")
    assert files == read_archives(tmp_path / "two")
    assert {(row.file, row.n_bytes, row.sha256) for row in manifest} == {
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert len({name.split("-")[1] for name in files}) == 5 < len(files)
    assert max(map(len, files.values())) <= 9_000

    index = (
        spark.read.parquet(f"{tmp_path}/one/index").orderBy("file", "offset").collect()
    )
    assert [row.page_id for row in index] == list(range(200))
    headers = []
    for row in index:
        header, _, body = (
            gzip.decompress(files[row.file][row.offset :][: row.length])
            .decode()
            .partition("\r\n\r\n")
        )
        headers.append(dict(line.split(": ", 1) for line in header.split("\r\n")[1:]))
        assert headers[-1]["WARC-Block-Digest"] == f"sha1:{digest(body[:-4])}"
        assert int(headers[-1]["Content-Length"]) == len(body[:-4].encode())
    assert [header.get("WARC-Refers-To") for header in headers] == [
        h["WARC-Record-ID"] for h in headers[150:]
    ] + [None] * 150


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "a", "tiny"), (2, "b", "tiny"), (3, "c", "large"), (4, "d", "large")]
    write_warc(documents(spark, rows, SCHEMA), tmp_path / "out", min_revisit_bytes=5)
    records_df = read_warc(spark, tmp_path / "out").select("page_id", "refers_to")
    assert_same_rows(records_df, [(1, None), (2, None), (3, 4), (4, None)])


def test_detects_corrupted_payload(spark, tmp_path):
    write_warc(documents(spark, [(1, "a", "before")], SCHEMA), tmp_path / "out")
    [file] = (tmp_path / "out" / "records").iterdir()
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"before", b"after!"))
    )
    with pytest.raises(Exception, match="doesn't match its digest"):
        read_warc(spark, tmp_path / "out").collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_warc(documents(spark, [], SCHEMA), tmp_path / "out").isEmpty()
    assert read_warc(spark, tmp_path / "out").isEmpty()


def test_warc_records_query_returns_metadata_for_every_page(spark, small_dir):
    pages = queries.read_table(spark, small_dir, "pages").orderBy("page_id").collect()
    max_id_by_html = {page.html: page.page_id for page in pages}
    expected = [
        (
            i,
            len(html.encode()),
            digest(html),
            *(
                ("response", None)
                if max_id_by_html[html] == i
                else ("revisit", max_id_by_html[html])
            ),
        )
        for i, _, html in pages
    ]
    assert_same_rows(queries.warc_records(spark, small_dir), expected)
