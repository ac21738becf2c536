"""Test block-based exact deduplication against a reference implementation that groups by the full text."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256
from itertools import product

import pytest

from sharetide.llm import queries
from sharetide.llm.exact_dedup import exact_duplicates
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_doc_ids


def reference_exact_dedup(
    rows: list[tuple], whitespace_pattern: str = r"[\x20\x09-\x0D]"
) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(whitespace_pattern, "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    return [
        (
            member[-1],
            min(members)[-1],
            len(members),
            rank == 0,
            sha256(content.encode()).hexdigest(),
        )
        for content, members in groups.items()
        for rank, member in enumerate(sorted(members))
    ]


@pytest.mark.usefixtures("tight_limits")
def test_distinguishes_texts_with_shared_blocks(spark):
    texts = [
        "".join(letters)
        for length in range(8)
        for letters in product("ab", repeat=length)
    ]
    rows = with_doc_ids(
        [*texts, *(" ".join(text) for text in texts[::3]), *["abab\n"] * 150]
    )
    assert_same_rows(
        exact_duplicates(documents(spark, rows), block_bytes=2),
        reference_exact_dedup(rows),
    )


def test_handles_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[-1][1]
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text + " "),
        (2, long_text[:-1] + "!"),
        (3, "a b"),
        (4, "ab"),
        (5, "a b"),
        (6, "a\tb"),
    ]
    assert_same_rows(
        exact_duplicates(documents(spark, rows), block_bytes=200_000),
        reference_exact_dedup(rows),
    )


def test_supports_whitespace_sensitive_matching(spark):
    rows = with_doc_ids(["a b", "ab", "a b", None, ""])
    assert_same_rows(
        exact_duplicates(documents(spark, rows), ignore_white_space=False),
        reference_exact_dedup(rows, "^$"),
    )


def test_handles_empty_input(spark):
    assert exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.exact_copies(spark, medium_dir), queries.EXACT_COPIES_SQL, medium_dir
    )
