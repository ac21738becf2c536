"""Test PII seed spans against Python regex matches, and bootstrapping on synthetic contexts.

All addresses, numbers and handles are synthetic test data.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sharetide.llm import queries
from sharetide.llm.pii import BootstrapConfig, find_pii, redact
from sharetide.runtime import BROADCAST_ROWS
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_doc_ids, random_text
from tests.panels import settings


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    return (
        14 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def seed_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_seed_spans_are_leftmost_valid_matches(spark):
    fragments = [
        *"@.+- ()_😀é\n0",
        "a",
        "b.c",
        "a@b.c",
        "1.2",
        "255",
        "256",
        "007",
        "10.0.0.1",
        "4111 1111-1111 1111",
    ]
    fragments += ["+1 (202) 555-0100", "79927398713000", "+4111111111111111"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1_500)
    ]
    results = (
        find_pii(documents(spark, with_doc_ids(texts)), BootstrapConfig(iterations=0))
        .orderBy("doc_id")
        .collect()
    )
    assert [[(s.kind, s.start, s.end) for s in row.pii] for row in results] == list(
        map(seed_spans, texts)
    )
    assert all(
        texts[row.doc_id][s.start : s.end] == s.value
        for row in results
        for s in row.pii
    )
    assert {span.kind for row in results for span in row.pii} == set(RULES)


def test_handles_edge_cases_and_long_repetitive_text(spark):
    long_texts = [
        "7" * 200_000,
        " 1" * 100_000 + "a",
        "a" * 200_000 + "@",
        "x@" + "a." * 100_000 + "b",
        "1.1.1.1, " * 20_000,
    ]
    pii_df = find_pii(
        documents(spark, [*EDGE_CASE_ROWS, *with_doc_ids(long_texts)]),
        keep=["doc_id", "row", "pii"],
    )
    assert pii_df.columns == ["doc_id", "row", "pii"]
    expected = [
        *((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS),
        *with_doc_ids([0, 0, 0, 1, 20_000]),
    ]
    assert_same_rows(pii_df.select("doc_id", F.size("pii")), expected)
    assert find_pii(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("iterations", "limits"), [(1, {}), (4, {}), (4, {BROADCAST_ROWS: 0})]
)
def test_bootstrapping_iteratively_finds_identifiers_in_reliable_contexts(
    spark, iterations, limits
):
    handles = [f"@user_{n}" for n in range(6)]
    sentences = [
        *[f"Reach me: person{n}@example.org" for n in range(12)],
        *[f"reach me {handle}" for handle in [*handles, "(202) 555-0143"]],
        *[f"follow {handle}" for handle in [*handles, "@late_comer"]],
        *[
            f"of the {filler}"
            for filler in [
                "10.0.0.1",
                "10.0.0.2",
                "10.0.0.3",
                "10.0.0.4",
                "ISO-9001",
                *"abcdef",
            ]
        ],
        *["copied line only@example.org"] * 9,
        "copied line AB-123456",
    ]
    texts = [
        f"{random_text(n, 5)} {sentence} {random_text(100 + n, 5)}"
        for n, sentence in enumerate(sentences)
    ]
    with settings(spark, limits):
        pii_df = find_pii(
            documents(spark, with_doc_ids(texts)),
            BootstrapConfig(iterations=iterations),
        )
        identifiers = (
            pii_df.selectExpr("doc_id", "inline(pii)")
            .filter("kind = 'identifier'")
            .collect()
        )
    transitive_matches = ["@late_comer"] if iterations > 1 else []
    assert sorted(row.value for row in identifiers) == sorted(
        [*handles * 2, "(202) 555-0143", *transitive_matches]
    )
    assert all(
        texts[row.doc_id][row.start : row.end] == row.value and 0.6 < row.confidence < 1
        for row in identifiers
    )


def test_redaction_merges_overlapping_spans(spark):
    texts = [
        "😀 to a.b@example.org, 10.0.0.1@example.org or 10.0.0.2.",
        "nothing",
        None,
    ]
    pii_df = find_pii(
        documents(spark, with_doc_ids(texts)),
        BootstrapConfig(iterations=0),
        keep=["text"],
    )
    expected = [("😀 to <email>, <email> or <ip>.",), ("nothing",), (None,)]
    assert_same_rows(pii_df.select(redact(F.col("text"), F.col("pii"))), expected)


def test_personal_data_query_returns_only_seed_spans(spark, medium_dir):
    expected = []
    for doc in queries.read_table(spark, medium_dir, "documents").collect():
        spans = seed_spans(doc.text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        expected.append(
            (
                doc.doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(queries.personal_data(spark, medium_dir), expected)
