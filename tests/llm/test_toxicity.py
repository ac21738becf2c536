"""Test the held-out accuracy of the positive-unlabelled classifier. The insults are synthetic nonsense words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sharetide.llm import queries
from sharetide.llm.toxicity import TrainingConfig, drop_toxic, train_toxicity
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from tests.panels import make_df

INSULTS = ["blorgwit", "snarfhead", "zükface", "grelp", "vrunt"]
VOCABULARY = random_text(0, 800).split()


def make_corpus(doc_ids: range) -> list[tuple]:
    """Generate ``(doc_id, text)`` rows in which every fifth document is toxic."""
    rows = []
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        words = rng.choices(VOCABULARY, k=rng.randint(20, 400))
        words += rng.choices(INSULTS, k=2 + len(words) // 60) * (doc_id % 5 == 0)
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    return rows


def make_ids_df(spark, doc_ids):
    return make_df(spark, [(doc_id,) for doc_id in doc_ids], "id long")


@pytest.mark.parametrize(
    "training", [TrainingConfig(), TrainingConfig(max_toxic=40, max_unlabelled=500)]
)
def test_model_generalizes_from_few_labelled_positives(spark, training):
    positives_df = make_ids_df(spark, [*range(5, 1_000, 20), 5, None, 10**9])
    model = train_toxicity(
        documents(spark, [*make_corpus(range(1_000)), *EDGE_CASE_ROWS]),
        positives_df,
        0.2,
        training,
    )
    held_out_df = documents(spark, make_corpus(range(1_000, 1_500)))
    assert (
        held_out_df.where((model.score() >= 0.5) != (F.col("doc_id") % 5 == 0)).count()
        <= 5
    )

    toxic_rows = [
        (1, "GRELP!!! You «ZÜKFACE», snarfheads"),
        (2, f"{random_text(3, 3_000)} {' '.join(INSULTS * 20)}"),
    ]
    assert_same_rows(
        drop_toxic(documents(spark, EDGE_CASE_ROWS + toxic_rows), model),
        documents(spark, EDGE_CASE_ROWS),
    )


def test_training_does_not_depend_on_partitioning(spark):
    docs_df = documents(spark, make_corpus(range(300)))
    positives_df = make_ids_df(spark, range(0, 300, 10))
    assert train_toxicity(docs_df, positives_df, 0.2) == train_toxicity(
        docs_df.orderBy("text").coalesce(1), positives_df, 0.2
    )


@pytest.mark.parametrize(("n_docs", "n_confirmed"), [(0, 5), (20, 0), (3, 3)])
def test_keeps_all_rows_when_training_data_is_insufficient(spark, n_docs, n_confirmed):
    docs_df = documents(spark, make_corpus(range(n_docs)))
    assert (
        drop_toxic(
            docs_df,
            train_toxicity(docs_df, make_ids_df(spark, range(n_confirmed)), 0.2),
        ).count()
        == n_docs
    )


def test_toxicity_scores_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out_pdf = scores_df.where("held_out").toPandas()
    assert held_out_pdf.score.between(0, 1).all()
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.9
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir):
    docs_df, labels_df = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic",
        F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    assert queries.toxicity_model(docs_df, labels_df) == queries.toxicity_model(
        docs_df, flipped_df
    )
