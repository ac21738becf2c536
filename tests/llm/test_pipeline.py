"""Test the pipeline stages on a corpus with known toxic, duplicate and contaminated documents."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from sharetide.llm.staging import stage
from sharetide.llm.token_records import read_token_records
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, apply_random_edits, random_text
from tests.llm.test_token_records import expected_ids
from tests.llm.test_toxicity import make_corpus
from tests.panels import make_df

SCHEMA = "doc_id long, text string, source string"


def write_tables(spark, data_dir, doc_rows, label_rows, benchmark_rows) -> str:
    documents(spark, doc_rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, label_rows, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    benchmark_text = random_text(1, 30)
    original_text = random_text(2, 200)
    toxic = [row for row in make_corpus(range(400)) if row[0] % 5 == 0]
    duplicates = [
        (2_001, original_text),
        (2_002, apply_random_edits(original_text, 2, 1)),
        (900, random_text(900, 40)),
    ]
    contaminated = [
        (3_000, f"{random_text(3, 50)} {benchmark_text} {random_text(4, 50)}")
    ]
    rows = [
        *make_corpus(range(400)),
        *EDGE_CASE_ROWS,
        (2_000, original_text),
        *duplicates[:2],
        *contaminated,
    ]
    rows_with_source = [
        (*row, ["web", "web", "web", "books", None][n % 7 % 5])
        for n, row in enumerate(rows)
    ]
    labels = [*((n, int(n % 5 == 0)) for n in range(250)), (None, 1), (7, None)]
    data_dir = write_tables(
        spark, tmp_path, rows_with_source, labels, [(1, benchmark_text), (None, None)]
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], data_dir), name).rows)
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    stage_rows = [
        Counter(map(tuple, df.select("doc_id", "text").collect()))
        for df in stage_dfs[:-1]
    ]
    assert [
        before - after for before, after in zip(stage_rows, stage_rows[1:4])
    ] == list(map(Counter, [toxic, duplicates, contaminated]))
    assert set(stage_rows[4]) < set(stage_rows[3]) and max(stage_rows[4].values()) > 1

    records = (
        read_token_records(spark, stage_dfs[-1].first().folder)
        .orderBy("start")
        .collect()
    )
    expected = Counter(
        (doc_id, tuple(expected_ids(text))) for doc_id, text in stage_rows[4].elements()
    )
    assert Counter((record.doc_id, tuple(record.ids)) for record in records) == expected
    assert (
        sum(prev.doc_id == curr.doc_id for prev, curr in zip(records, records[1:])) < 10
    )


def test_writes_records_to_output_dir_and_refuses_to_overwrite(spark, tmp_path):
    data_dir = write_tables(
        spark, tmp_path, [(n, random_text(n, 20), "web") for n in range(20)], [], []
    )
    out_dir = f"{tmp_path}/tokens"
    summary_df = corpus_pipeline.run(spark, data_dir, out_dir=out_dir).select(
        "doc_id", "start"
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, data_dir, out_dir=out_dir)
    assert not summary_df.isEmpty()
    assert_same_rows(
        read_token_records(spark, out_dir).select("doc_id", "start"), summary_df
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
