"""Training data pipeline: filter, deduplicate, decontaminate, mix and encode raw documents into token records.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharetide.llm.decontamination import decontaminate
from sharetide.llm.jaccard_join import drop_near_duplicates
from sharetide.llm.mixing import mix_sources
from sharetide.llm.queries import (
    SOURCE_WEIGHTS,
    encoded_digests,
    read_table,
    toxicity_model,
)
from sharetide.llm.shards import resolve_new_folder
from sharetide.llm.staging import stage
from sharetide.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on confirmed toxic examples. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest id in each near-duplicate cluster. All texts without words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch at the target source weights. Upsampled copies keep the original document id."""
    return mix_sources(docs, SOURCE_WEIGHTS, annotate=False)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write one token record per row and return each record's location, size, checksum and output ``folder``.

    Input order is preserved: sorting by id would undo the shuffle and make copies of a document adjacent.
    """
    return encoded_digests(docs, sort_by_id=False, out_dir=out_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("token_records", encode),
]


def run(spark: SparkSession, sf_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage to read.

    Token records are written to ``out_dir``, or to the shared directory by default. Fails before running any stage
    if ``out_dir`` already exists.
    """
    out_dir = out_dir and resolve_new_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for name, stage_fn in STAGES:
        options = {"out_dir": out_dir} if stage_fn is encode else {}
        staged = stage(stage_fn(spark, docs, sf_dir, **options), f"pipeline-{name}")
        if previous is not None:
            previous.discard()
        docs, previous = staged.rows, staged
    return docs
