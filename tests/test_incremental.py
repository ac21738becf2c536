"""Check that incremental jobs produce the same result regardless of batching, arrival order, failures and replays."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sharetide.plans.maintenance import (
    RevisedPanel,
    merge_workbook_deliveries,
    refresh_market_metrics,
    upsert_panel,
)
from sharetide.queries import ingest as ingest_queries
from sharetide.queries import streams
from sharetide.queries.revisions import PANEL_UPSERT_SQL, REFRESH_MARKET_METRICS_SQL
from sharetide.runtime import STORE_BUCKETS
from sharetide.sources.export import invalid_rows
from sharetide.sources.store import KeyedTable, AppendLog
from sharetide.sources.tables import (
    read_export,
    read_panel,
    read_table,
    stream_table,
    table_path,
)
from sharetide.streaming import ingest, revisions
from tests.compare import assert_matches_sql, assert_same_rows
from tests.panels import QUARTERS, make_df, settings
from tests.spreadsheets import make_market_workbook


def fail_after_call(target_class: type, method_name: str):
    """Patch a method to raise after it succeeds, simulating a crash immediately after a write."""
    original_method = getattr(target_class, method_name)

    def call_then_fail(*args, **kwargs):
        original_method(*args, **kwargs)
        raise InterruptedError

    return patch.object(target_class, method_name, call_then_fail)


def fail_before_call(target_class: type, method_name: str):
    return patch.object(target_class, method_name, side_effect=InterruptedError)


def run_with_failures(
    spark,
    data_dir: str,
    table: str,
    work_dir: Path,
    start_job,
    write_method=(KeyedTable, "replace"),
):
    """Stream a table as four files of shuffled rows, injecting one failure before a write and one after."""
    rows = pq.read_table(table_path(data_dir, table))
    shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
    input_dir = Path(table_path(work_dir, table))
    input_dir.mkdir()

    def append_and_run(*parts: int):
        for part in parts:
            pq.write_table(
                rows.take(shuffled_indices[part::4]), input_dir / f"{part}.parquet"
            )
        return start_job(
            stream_table(spark, work_dir, table, files_per_batch=1), f"{work_dir}/job"
        ).result()

    append_and_run(0)
    with fail_before_call(*write_method), pytest.raises(StreamingQueryException):
        append_and_run(1)
    with fail_after_call(*write_method), pytest.raises(StreamingQueryException):
        append_and_run()
    return append_and_run(2, 3)


def test_market_summary_stream(spark, awkward_dir, tmp_path):
    summary = run_with_failures(
        spark, awkward_dir, "export_rows", tmp_path, ingest.keep_market_summary
    )
    assert_matches_sql(summary, streams.STREAM_MARKET_SUMMARY_SQL, awkward_dir)
    quarantined = spark.read.parquet(f"{tmp_path}/job/quarantine").drop("kpi_value")
    assert_same_rows(
        quarantined, invalid_rows(read_export(spark, awkward_dir)).drop("kpi_value")
    )


def test_quality_stream(spark, awkward_dir, tmp_path):
    counts = run_with_failures(
        spark, awkward_dir, "subscriber_panel", tmp_path, ingest.keep_quality_counts
    )
    assert_matches_sql(counts, streams.STREAM_QC_REPORT_SQL, awkward_dir)


@pytest.mark.parametrize("last_written", ["quality", "actors"])
def test_quality_counts_update_exactly_once_without_full_market_scan(
    spark, tmp_path, last_written
):
    input_dir = Path(table_path(tmp_path, "subscriber_panel"))
    input_dir.mkdir()
    original_read = KeyedTable.read
    original_replace = KeyedTable.replace
    n_actors_read = []

    def run_stream():
        return ingest.keep_quality_counts(
            stream_table(spark, tmp_path, "subscriber_panel"), f"{tmp_path}/job"
        ).result()

    def counting_read(table, near=None):
        if table.path.endswith("actors"):
            n_actors_read.append(original_read(table, near).count())
        return original_read(table, near)

    def replace_then_fail(table, *args):
        original_replace(table, *args)
        if table.path.endswith(last_written):
            raise InterruptedError

    first_batch = [(1, f"actor {i}", "2022Q4", 5) for i in range(400)]
    second_batch = [
        (1, "actor 0", "2022Q4", None),
        (1, "actor 1", "1980Q1", 6),
        (1, "newcomer", "2022Q4", 7),
    ]
    pq.write_table(
        make_df(spark, first_batch, "subscriber_panel").toArrow(),
        input_dir / "first.parquet",
    )
    with settings(spark, {STORE_BUCKETS: 16}):
        run_stream()
    pq.write_table(
        make_df(spark, second_batch, "subscriber_panel").toArrow(),
        input_dir / "later.parquet",
    )
    with patch.multiple(KeyedTable, read=counting_read, replace=replace_then_fail):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run_stream()
    assert_same_rows(run_stream(), [(1, 403, 401, 2, 1, 1)])
    assert 0 < sum(n_actors_read) < 120


def append_and_run_qc_stream(spark, work_dir: Path, rows: list[tuple]):
    """Write synthetic panel ``rows`` to a new input file and run the quality stream on it."""
    input_dir = Path(table_path(work_dir, "subscriber_panel"))
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_df(spark, rows, "subscriber_panel").toArrow(),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    return ingest.keep_quality_counts(
        stream_table(spark, work_dir, "subscriber_panel"), f"{work_dir}/job"
    ).result()


@pytest.mark.parametrize(("n_buckets", "tasks_per_bucket"), [(4, 1), (2, 2)])
def test_quality_batch_writes_one_bucket_per_task(
    spark, tmp_path, n_buckets, tasks_per_bucket
):
    with settings(spark, {STORE_BUCKETS: n_buckets}):
        for quarter in QUARTERS[:2]:
            counts = append_and_run_qc_stream(
                spark,
                tmp_path,
                [(n % 100, f"actor {n}", quarter, 5) for n in range(300)],
            )
    assert_same_rows(counts, [(market, 6, 3, 2, 0, 0) for market in range(100)])
    for table in ("actors", "calendars", "quality"):
        files_per_bucket = Counter(
            file.parent
            for file in tmp_path.glob(f"job/{table}/*/*/_bucket=*/*.parquet")
        )
        assert max(files_per_bucket.values()) == tasks_per_bucket


def test_quality_counts_handle_null_keys_distant_quarters_and_empty_batches(
    spark, tmp_path
):
    assert append_and_run_qc_stream(spark, tmp_path, []).isEmpty()
    first_batch = [
        (1, "A", "2022Q4", 1),
        (1, "A", "1980Q1", 2),
        (1, "B", "2022Q4", 3),
        (1, None, "2022Q4", None),
    ]
    first_batch += [
        (None, "A", "2022Q4", 4),
        (None, "A", "2022Q4", 4),
        (2, "A", None, 5),
    ]
    expected = [(1, 4, 2, 2, 0, 1), (None, 2, 1, 1, 1, 0), (2, 1, 1, None, None, 0)]
    assert_same_rows(append_and_run_qc_stream(spark, tmp_path, first_batch), expected)

    second_batch = [
        (1, "A", "2022Q4", None),
        (1, "B", "1960Q1", 6),
        (1, "", "1960Q1", 7),
        (1, "", "2022Q4", 8),
    ]
    second_batch += [
        (1, None, "2022Q4", 9),
        (None, "B", "2022Q3", 1),
        (2, "A", "2022Q4", 2),
    ]
    expected = [(1, 9, 3, 3, 2, 2), (None, 3, 2, 2, 1, 0), (2, 2, 1, 1, 0, 0)]
    assert_same_rows(append_and_run_qc_stream(spark, tmp_path, second_batch), expected)


def test_latest_figures_stream(spark, awkward_dir, tmp_path):
    latest = run_with_failures(
        spark, awkward_dir, "panel_updates", tmp_path, revisions.keep_latest_figures
    )
    assert_matches_sql(latest, streams.STREAM_LATEST_FIGURES_SQL, awkward_dir)


def test_concentration_stream(spark, awkward_dir, tmp_path):
    def start_job(updates, job_dir):
        return revisions.maintain_concentration(
            read_panel(spark, awkward_dir), updates, job_dir
        )

    result = run_with_failures(spark, awkward_dir, "panel_updates", tmp_path, start_job)
    assert_matches_sql(result, streams.STREAM_CONCENTRATION_SQL, awkward_dir)


def test_top_gainers_stream(spark, awkward_dir, tmp_path):
    def start_job(updates, job_dir):
        return revisions.maintain_top_gainers(
            read_panel(spark, awkward_dir),
            updates,
            job_dir,
            start="2022Q4",
            end="2023Q1",
        )

    gainers = run_with_failures(
        spark, awkward_dir, "panel_updates", tmp_path, start_job
    )
    assert_matches_sql(gainers, streams.STREAM_TOP_GAINERS_SQL, awkward_dir)


def test_workbook_stream_matches_batch_load(spark, medium_dir, tmp_path):
    totals = run_with_failures(
        spark,
        medium_dir,
        "workbooks",
        tmp_path,
        ingest.ingest_workbooks,
        (AppendLog, "append"),
    )
    panel = ingest_queries.load_workbook_panels(spark, medium_dir)
    assert_same_rows(AppendLog(spark, f"{tmp_path}/job/panel").read(), panel)
    assert_same_rows(
        totals,
        panel.groupBy("workbook_id", "quarter").agg(F.sum("subscribers"), F.count("*")),
    )
    rejected = ingest_queries.validate_workbooks(spark, medium_dir).filter(
        "status != 'ok'"
    )
    assert_same_rows(
        AppendLog(spark, f"{tmp_path}/job/refused").read().select(rejected.columns),
        rejected,
    )


def test_running_stream_picks_up_new_xlsx_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = ingest.ingest_workbook_folder(
        spark, tmp_path / "inbox", tmp_path / "job", every="1 second"
    )
    try:
        for subscribers in (3, None, 4):
            (tmp_path / "next").write_bytes(
                make_market_workbook({"A": [subscribers]}, QUARTERS)
                if subscribers
                else b""
            )
            (tmp_path / "next").rename(tmp_path / "inbox" / f"{subscribers} é+.xlsx")
            job.queries[0].processAllAvailable()
    finally:
        job.stop()
    assert_same_rows(
        job.table.read().drop("workbook_id"), [("2021Q1", 3, 1), ("2021Q1", 4, 1)]
    )
    rejected = AppendLog(spark, tmp_path / "job" / "refused").read()
    assert_same_rows(
        rejected.select("file_name", "status"), [("None é+.xlsx", "unreadable")]
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (upsert_panel, PANEL_UPSERT_SQL),
        (refresh_market_metrics, REFRESH_MARKET_METRICS_SQL),
    ],
    ids=["upsert", "refresh"],
)
def test_out_of_order_updates_with_failure_and_replay(
    spark, awkward_dir, tmp_path, job, sql
):
    panel = read_panel(spark, awkward_dir)
    updates = read_table(spark, awkward_dir, "panel_updates")
    newer_updates = updates.filter("month(published_at) > 1")
    older_updates = updates.filter("month(published_at) = 1")
    job(panel, newer_updates, tmp_path)
    with fail_before_call(KeyedTable, "replace"), pytest.raises(InterruptedError):
        job(panel, older_updates, tmp_path)
    job(panel, older_updates, tmp_path)
    assert_matches_sql(
        job(panel, older_updates.filter("market_id = 2"), tmp_path), sql, awkward_dir
    )


def test_refresh_rewrites_only_affected_markets(spark, awkward_dir, tmp_path):
    updates = read_table(spark, awkward_dir, "panel_updates").filter("market_id = 2")
    metrics = refresh_market_metrics(read_panel(spark, awkward_dir), updates, tmp_path)
    latest_delta = spark.read.parquet(
        KeyedTable(spark, tmp_path / "metrics").live_folders()[-1] + "/rows"
    )
    assert_same_rows(latest_delta.drop("_bucket"), metrics.filter("market_id = 2"))


def test_batch_with_many_markets_reads_only_affected_buckets(spark, tmp_path):
    panel = spark.range(2_000).selectExpr(
        "id AS market_id", "'A' AS actor", "'2021Q1' AS quarter", "1L AS subscribers"
    )
    revised_panel = RevisedPanel(panel, tmp_path, ["market_id"])
    [bucket_dir] = tmp_path.glob("base/*/rows/_bucket=1")
    update_values = {
        "subscribers": 2,
        "update_id": 1,
        "withdrawn": False,
        "published_at": datetime(2023, 1, 1),
    }
    updates = spark.read.parquet(str(bucket_dir)).withColumns(
        {name: F.lit(value) for name, value in update_values.items()}
    )
    affected_keys, rows = revised_panel.revise(updates)
    assert (
        affected_keys.count()
        == rows.filter("subscribers = 2").count()
        == rows.count()
        == updates.count()
        > 200
    )
    assert {
        Path(file).parent.name for file in rows.inputFiles() if str(tmp_path) in file
    } == {"_bucket=1"}


def test_incremental_upsert_writes_only_updated_keys(spark, awkward_dir, tmp_path):
    panel = read_panel(spark, awkward_dir)
    updates = read_table(spark, awkward_dir, "panel_updates")
    existing_files = set(
        upsert_panel(panel, updates.filter("market_id != 2"), tmp_path).inputFiles()
    )
    merged = upsert_panel(panel, updates.filter("market_id = 2"), tmp_path)
    assert existing_files < set(merged.inputFiles())
    new_rows = spark.read.parquet(
        *[
            file
            for file in set(merged.inputFiles()) - existing_files
            if "/rows/" in file
        ]
    )
    assert_same_rows(new_rows, merged.filter("market_id = 2 AND update_id IS NOT NULL"))


@pytest.mark.parametrize(
    "batches",
    [[range(8)], [[0, 3, 5], [1, 2, 4, 6, 7]], [[6, 2], [7, 5, 4, 1], [0, 3, 2]]],
)
def test_latest_valid_delivery_replaces_all_rows_for_file(spark, tmp_path, batches):
    deliveries = [
        ("revised", 1, {"A": [1], "Gone": [9]}),
        ("revised", 2, {"A": [2]}),
        ("revised", 2, {"A": [3]}),
        ("newly broken", 1, {"B": [4]}),
        ("newly broken", 2, {"B": ["n/a"]}),
        ("emptied", 1, {"C": [5]}),
        ("emptied", 2, {}),
        ("Revised", 3, {None: [6]}),
    ]
    rows = [
        (i, name, datetime(2023, 1, day), make_market_workbook(series, QUARTERS))
        for i, (name, day, series) in enumerate(deliveries)
    ]
    for batch in batches:
        workbooks = make_df(spark, [rows[i] for i in batch], "workbooks")
        with fail_after_call(KeyedTable, "replace"), pytest.raises(InterruptedError):
            merge_workbook_deliveries(workbooks, tmp_path)
        panel = merge_workbook_deliveries(workbooks, tmp_path)
    assert_same_rows(
        panel, [("revised", 2, "A", "2021Q1", 3), ("newly broken", 3, "B", "2021Q1", 4)]
    )
    rejected = (
        KeyedTable(spark, tmp_path / "refused").read().select("workbook_id", "status")
    )
    assert_same_rows(rejected, [(4, "missing_values"), (7, "missing_keys")])
