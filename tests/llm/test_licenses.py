"""Test the filtered containment join against a brute-force comparison of every block with every template."""

from __future__ import annotations

import random

import pytest

from sharetide.llm import queries
from sharetide.llm.license_notices import PHRASES, TEMPLATES
from sharetide.llm.licenses import scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_words,
    documents,
    with_doc_ids,
    random_text,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def pairs(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)

    def generate_text(n_words: int) -> str:
        return " ".join(rng.choices("abcdefghi", weights=range(1, 10), k=n_words))

    templates = [(f"t{n}", generate_text(2 + n)) for n in range(14)]
    texts = [generate_text(rng.randint(0, 150)) for _ in range(60)]
    expected = []
    for doc_id, text in enumerate(texts):
        for block_start in range(0, len(text.split()), 32):
            for template_id, (_, template) in enumerate(templates):
                bigrams = pairs(template.split())
                containment = len(
                    bigrams & pairs(text.split()[block_start : block_start + 65])
                ) / len(bigrams)
                expected += [(doc_id, block_start, template_id, containment)] * (
                    containment >= threshold
                )
    scanned_df = scan_licenses(
        documents(spark, with_doc_ids(texts)), templates, [], threshold=threshold
    )
    matches_df = scanned_df.selectExpr("doc_id", "inline(licenses.blocks)").drop(
        "label", "superseded"
    )
    assert len(expected) > 30
    assert_same_rows(matches_df, expected)


def test_labels_each_notice_regardless_of_offset(spark):
    cases = [
        (label, text, offset) for label, text in TEMPLATES for offset in (0, 29, 58, 63)
    ]
    texts = [
        f"{random_text(1, n)}\n * {text.upper().replace(' ', '\n * ')}. {random_text(2, 40)}"
        for _, text, n in cases
    ]
    scanned_df = scan_licenses(documents(spark, with_doc_ids(texts))).select(
        "doc_id", "licenses.labels", "licenses.score"
    )
    assert_same_rows(
        scanned_df, [(doc_id, [case[0]], 1.0) for doc_id, case in enumerate(cases)]
    )


def test_matches_reworded_notice_but_not_non_adjacent_words(spark):
    reworded = TEMPLATES[3][1].replace("person", "entity")
    texts = [reworded, " and ".join(reworded.split())]
    results = (
        scan_licenses(documents(spark, with_doc_ids(texts)))
        .orderBy("doc_id")
        .select("licenses.*")
        .collect()
    )
    assert [row.labels for row in results] == [["mit"], []]
    assert 0.8 < results[0].score < 1 and results[1].score == 0


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "under the"),
        (2, "mit license"),
        (3, f"{EDGE_CASE_ROWS[-1][1]} CC-BY-NC"),
    ]
    scanned_df = scan_licenses(documents(spark, rows).orderBy("doc_id").coalesce(1))
    expected = [
        (i, "mine", len(ascii_words(text, WORD_PATTERN)), ["cc-by-nc"] * (i == 3))
        for i, text in rows
    ]
    assert_same_rows(
        scanned_df.select("doc_id", "found", "licenses.n_words", "licenses.labels"),
        expected,
    )
    assert scan_licenses(documents(spark, [(1, None)])).first().licenses == (
        0,
        [],
        [],
        [],
        0,
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_license_labels_query_finds_all_phrases(spark, medium_dir):
    expected = []
    for doc in queries.read_table(spark, medium_dir, "documents").collect():
        words = ascii_words(doc.text, WORD_PATTERN)
        matches = [
            (i, label)
            for label, phrase in PHRASES
            for i in range(len(words))
            if phrase.startswith(words[i])
            and words[i : i + len(phrase.split())] == phrase.split()
        ]
        offsets = [i for i, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc.doc_id,
                len(words),
                len(matches),
                min(offsets or [None]),
                max(offsets or [None]),
                labels,
            )
        )
    results = queries.license_labels(spark, medium_dir).collect()
    assert_same_rows([row[:6] for row in results], expected)
    assert all(
        row.base_labels in row.labels and (row.score > 0) == bool(row.labels)
        for row in results
    )
