"""Check that writing metrics documents avoids redundant scans and recomputation of intermediate tables."""

from __future__ import annotations

import json
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetide.conventions import MARKET_KEYS
from sharetide.operators.documents import document_entries, document_values
from sharetide.plans.documents import (
    fetch_documents,
    publish_metrics_documents,
    write_documents,
)
from sharetide.queries.reports import fetch_metrics_documents
from sharetide.runtime import ROWS_PER_TASK
from sharetide.sources.store import current_run, publishing
from sharetide.sources.tables import table_path
from tests.compare import assert_same_rows
from tests.panels import make_df, settings
from tests.usage import make_large_panel, collect_job_metrics

N_ROWS = 12_600
# One entry per actor, plus 14 per two-quarter market.
N_ENTRIES = N_ROWS // 2 + 101 * 14


@pytest.fixture
def uneven_panel(spark) -> DataFrame:
    """Return a skewed panel with 100 markets of 60 actors and one market of 300."""
    return make_large_panel(spark, N_ROWS - 600).union(
        make_large_panel(spark, 600).withColumn("market_id", F.lit(100))
    )


@pytest.fixture
def odd_tables(spark, six_actors) -> tuple[DataFrame, DataFrame]:
    """Return a synthetic panel and labels with a null market, duplicates, null values and names that need escaping."""
    rows = [
        (None, "A", "2021Q1", 1),
        (None, "A", "2021Q1", 1),
        (2, "", "2021Q1", None),
        (2, 'é/~"\n', "2021Q2", 2**60),
    ]
    labels = [
        (1, "Giant A", 10),
        (1, "Giant A", 10),
        (1, "Giant B", -2),
        (1, "Niche A", None),
        (None, "A", 1),
    ]
    return six_actors.union(make_df(spark, rows, "subscriber_panel")), make_df(
        spark, labels, "segment_labels"
    )


@pytest.mark.parametrize(
    ("rows_per_task", "passes"), [(250_000, 1), (240, 2)], ids=["whole", "split"]
)
def test_entries_are_read_once_or_twice_with_large_markets(
    spark, uneven_panel, tmp_path, rows_per_task, passes
):
    def publish_and_read() -> DataFrame:
        publish_metrics_documents(
            uneven_panel, make_df(spark, [], "segment_labels"), tmp_path
        )
        return current_run(spark, tmp_path).read("documents")

    with settings(spark, {ROWS_PER_TASK: rows_per_task}):
        assert (
            collect_job_metrics(spark, publish_and_read).rows_read
            < 3 * N_ROWS + (passes + 0.5) * N_ENTRIES
        )


def test_reading_values_does_not_reshuffle_entries(spark, uneven_panel, tmp_path):
    values = publish_metrics_documents(
        uneven_panel, make_df(spark, [], "segment_labels"), tmp_path
    )
    assert collect_job_metrics(spark, lambda: values).shuffled_rows == 0


def test_storing_and_fetching_documents_does_not_materialize_entries(
    spark, uneven_panel, tmp_path
):
    uneven_panel.write.parquet(table_path(tmp_path, "subscriber_panel"))
    for name in ("segment_labels", "markets"):
        make_df(spark, [], name).write.parquet(table_path(tmp_path, name))
    spark.catalog.clearCache()
    job_metrics = collect_job_metrics(
        spark, lambda: fetch_metrics_documents(spark, tmp_path)
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert job_metrics.rows_read < 4 * N_ROWS + N_ENTRIES / 2


@pytest.mark.parametrize("keep", [True, False])
def test_edge_case_documents_and_values_match_those_from_stored_entries(
    spark, odd_tables, tmp_path, keep
):
    with patch(
        "sharetide.plans.documents.write_documents", wraps=write_documents
    ) as write_spy:
        values = publish_metrics_documents(
            *odd_tables, tmp_path / "direct", keep_entries=keep
        )
    with publishing(spark, tmp_path / "stored") as run:
        entries = write_documents(write_spy.call_args.args[0], run, MARKET_KEYS)
    assert_same_rows(values, document_values(entries))
    assert_same_rows(
        current_run(spark, tmp_path / "direct").read("documents"), run.read("documents")
    )
    assert entries.count() <= write_spy.call_args.kwargs["n_entries"]


def test_edge_case_rows_round_trip_with_single_label_join(
    spark, odd_tables, tmp_path, capsys
):
    panel, labels = odd_tables
    with patch(
        "sharetide.plans.documents.document_entries", wraps=document_entries
    ) as entries_spy:
        publish_metrics_documents(panel, labels, tmp_path)
    fetched = fetch_documents(tmp_path, panel.select("market_id"))
    # A null market has no quarterly metrics, so its document is incomplete and has no summary.
    assert_same_rows(
        fetched.drop("document"),
        [(1, True, 7, 8, 2), (2, True, 2, 2, 0), (None, True, None, None, None)],
    )
    documents = {
        row.market_id: json.loads(row.document) for row in fetched.dropna().collect()
    }
    assert documents[1]["clusters"]["members"] == {"-2": ["Giant B"], "10": ["Giant A"]}
    assert documents[2]["qc"]["partial_actors"] == {"": 1, 'é/~"\n': 1}
    assert documents[2]["qc"]["nulls"] == 1

    entries_spy.call_args.args[0].segments.explain()
    assert "Join" not in capsys.readouterr().out


def test_empty_panel_produces_no_documents(spark, tmp_path):
    panel = make_df(spark, [], "subscriber_panel")
    labels = make_df(spark, [], "segment_labels")
    assert publish_metrics_documents(panel, labels, tmp_path).isEmpty()
    assert current_run(spark, tmp_path).read("documents").isEmpty()
