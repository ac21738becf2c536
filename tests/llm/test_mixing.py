"""Test Poisson replication against the theoretical distribution and the target source weights."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pytest import approx

from sharetide.llm import queries
from sharetide.llm.mixing import mix_sources, repetition_rates, temperature_weights
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents

SCHEMA = "doc_id long, text string, source string"
ROWS = [
    (i, "x" * 9, "web" if i < 9_000 else "books" if i < 12_000 else "spam")
    for i in range(12_100)
]


def test_computes_repetition_rates_from_weights_and_volumes(spark):
    docs_df = documents(
        spark,
        [(1, "é" * 4, "a"), (2, "abcdef", "a"), (3, None, None), (4, "abc", "b")],
        SCHEMA,
    )
    rates_df = repetition_rates(docs_df, {"a": 1, None: 3, "absent": 5}, epochs=2)
    assert_same_rows(
        rates_df,
        [("a", 16, 0.25, 10.5 / 16), (None, 1, 0.75, 31.5), ("b", 4, 0.0, 0.0)],
    )
    shares_df = repetition_rates(docs_df, temperature_weights(0.5)).select(
        "source", "share"
    )
    assert_same_rows(shares_df, [("a", 4 / 7), (None, 1 / 7), ("b", 2 / 7)])


def test_copy_counts_are_poisson_distributed_and_output_is_shuffled(spark):
    mixed_df = mix_sources(documents(spark, ROWS, SCHEMA), {"web": 1, "books": 1})
    rows = mixed_df.select("doc_id", "source", "copy", "shuffle_key").collect()
    counts = Counter(row.doc_id for row in rows)
    assert sorted((row.doc_id, row.copy) for row in rows) == [
        (i, n) for i in sorted(counts) for n in range(counts[i])
    ]
    for ids in (range(9_000), range(9_000, 12_000)):
        rate = 6_050 / len(ids)
        histogram = Counter(counts[i] for i in ids)
        for n in range(6):
            assert histogram[n] / len(ids) == approx(
                math.exp(-rate) * rate**n / math.factorial(n), abs=0.025
            )
    assert max(counts) < 12_000
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert sum(row.source == "web" for row in rows[:2_000]) == approx(1_000, abs=100)


def test_output_depends_on_seed_but_not_partitioning(spark, request):
    docs_df = documents(spark, ROWS[::40], SCHEMA)
    baseline = mix_sources(docs_df, temperature_weights(0)).collect()
    assert baseline != mix_sources(docs_df, temperature_weights(0), seed=1).collect()
    request.getfixturevalue("tight_limits")
    assert (
        baseline
        == mix_sources(
            docs_df.orderBy("source").repartition(5), temperature_weights(0)
        ).collect()
    )


def test_handles_high_repetition_rates(spark):
    mixed_df = mix_sources(
        documents(spark, ROWS[:30], SCHEMA), {"web": 1}, epochs=5_000
    ).select("doc_id", "copy")
    counts = mixed_df.distinct().groupBy("doc_id").count().toPandas()["count"]
    assert counts.sum() == mixed_df.count()
    assert (counts.mean(), counts.std()) == (
        approx(5_000, abs=50),
        approx(math.sqrt(5_000), rel=0.4),
    )


def test_preserves_columns_for_edge_case_rows(spark):
    docs_df = documents(spark, [(*row, None) for row in EDGE_CASE_ROWS], SCHEMA)
    mixed_df = mix_sources(docs_df, temperature_weights(1), epochs=9, annotate=False)
    assert mixed_df.columns == docs_df.columns
    assert set(mixed_df.collect()) == set(docs_df.collect())


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert mix_sources(documents(spark, [], SCHEMA), {"web": 1}).isEmpty()
    for weights in ({"web": -1}, {"web": math.nan}, {"absent": 1}):
        with pytest.raises(ValueError):
            mix_sources(documents(spark, ROWS[:3], SCHEMA), weights)


def test_source_mix_query_samples_about_one_epoch(spark, medium_dir):
    n_docs = queries.read_table(spark, medium_dir, "documents").count()
    assert queries.source_mix(spark, medium_dir).count() == approx(n_docs, rel=0.12)
