"""Test that token records match the reference tokenizer and round-trip exactly."""

from __future__ import annotations

import os
import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sharetide.llm import encoding, queries
from sharetide.llm.token_records import (
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_doc_ids, random_text

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_PATH = TOKENIZER_DIR / queries.TOKENIZER_FILE
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
ENCODER = encoding.Encoder(TOKENIZER_PATH.read_text(encoding="utf-8"))
TEXT_FRAGMENTS = [
    *" \n\t.,!?'\x1c\x85     　é…日1_",
    "  ",
    "a",
    "The",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def expected_ids(text: str | None, end_id: int = 2) -> list[int]:
    return [
        *REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@examples(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = ENCODER.encode(pa.array(texts))
    assert [
        [*token_ids.tolist(), 2] for token_ids in np.split(ids, offsets[1:-1])
    ] == list(map(expected_ids, texts))


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_with_small_cache_matches_reference_tokenizers(monkeypatch, name):
    monkeypatch.setattr(encoding, "_CACHE_SLOTS", 256)
    tokenizer_json = (TOKENIZER_DIR / name).read_text(encoding="utf-8")
    encoder = encoding.Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    for text in [random_text(seed % 7, 25) for seed in range(30)]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *with_doc_ids([random_text(seed, 50) for seed in range(40)]),
    ]
    manifest_df = write_token_records(
        documents(spark, rows),
        tmp_path / "a b%",
        TOKENIZER_PATH,
        end_id=2,
        file_bytes=1500,
    )
    assert manifest_df.count() > 10
    assert manifest_df.filter("n_bytes > 1500 AND n_records > 1").isEmpty()

    records = read_token_records(spark, tmp_path / "a b%").orderBy("start").collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in records) == Counter(
        (i, tuple(expected_ids(t))) for i, t in rows
    )
    assert [r.doc_id for r in records] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [r.start for r in records] == np.cumsum([0, *(len(r.ids) for r in records)])[
        :-1
    ].tolist()


def test_index_supports_shuffled_reads_and_framing_matches_spec(spark, tmp_path):
    rows = with_doc_ids([random_text(seed, 9) for seed in range(30)])
    out_dir = tmp_path / "tokens"
    write_token_records(
        documents(spark, rows), out_dir, TOKENIZER_PATH, end_id=70_000, sort_by_id=False
    )
    baseline, same_seed_rows, other_seed_rows = (
        read_shuffled(spark, out_dir, seed=seed).collect() for seed in (1, 1, 2)
    )
    assert baseline == same_seed_rows != other_seed_rows
    assert (
        sorted(baseline)
        == sorted(other_seed_rows)
        == [(i, expected_ids(text, 70_000)) for i, text in rows]
    )

    index_entry = spark.read.parquet(f"{out_dir}/index").filter("doc_id = 7").first()
    record = (out_dir / "records" / index_entry.file).read_bytes()[
        index_entry.offset :
    ][: index_entry.length]
    ids = expected_ids(rows[7][1], 70_000)
    payload = struct.pack(f"<BBq{len(ids)}I", 4, 1, 7, *ids)

    def append_masked_crc(data: bytes) -> bytes:
        crc = zlib.crc32(data)
        return data + struct.pack(
            "<I", (crc // 2**15 + crc * 2**17 + 0xA282EAD8) % 2**32
        )

    assert record == append_masked_crc(
        struct.pack("<Q", len(payload))
    ) + append_masked_crc(payload)


@pytest.mark.parametrize("place", [6, 25])
def test_detects_corrupted_length_or_payload(spark, tmp_path, place):
    write_token_records(
        documents(spark, [(1, random_text(1, 20))]),
        tmp_path / "tokens",
        TOKENIZER_PATH,
        end_id=2,
    )
    [file] = (tmp_path / "tokens" / "records").iterdir()
    # Flip one bit to simulate corruption.
    data = bytearray(file.read_bytes())
    data[place] ^= 1
    file.write_bytes(data)
    with pytest.raises(Exception, match="fails its checksum"):
        read_token_records(spark, tmp_path / "tokens").collect()


def test_handles_empty_input_and_rejects_existing_or_incomplete_dirs(spark, tmp_path):
    assert write_token_records(
        documents(spark, []), tmp_path / "none", TOKENIZER_PATH, end_id=2
    ).isEmpty()
    assert read_token_records(spark, tmp_path / "none").isEmpty()
    with pytest.raises(FileExistsError):
        write_token_records(
            documents(spark, []), tmp_path / "none", TOKENIZER_PATH, end_id=2
        )
    with pytest.raises(FileNotFoundError):
        read_token_records(spark, tmp_path)


def test_token_records_query_matches_reference_tokenizer(spark, small_dir):
    expected, start = [], 0
    for doc in (
        queries.read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = expected_ids(doc.text)
        expected.append(
            (
                doc.doc_id,
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert sorted(queries.token_records(spark, small_dir).collect()) == expected
