"""Streaming ingestion of workbooks, raw export rows and panel rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharetide.conventions import (
    EXPORT_MARKET_KEYS,
    MARKET_KEYS,
    WORKBOOK_MARKET_KEYS,
    Keys,
)
from sharetide.operators.groups import join_lookup
from sharetide.operators.series import quarter_bitmaps
from sharetide.operators.trend import period_totals, with_growth
from sharetide.runtime import checkpoint, run_concurrently
from sharetide.sources import workbooks
from sharetide.sources.export import invalid_rows, tidy_panel
from sharetide.sources.store import PARTITION, KeyedTable, AppendLog
from sharetide.streaming.job import StreamingJob, list_batch_files, create_stream_writer

_QUALITY_COLUMNS = ("n_rows", "n_actors", "n_quarters", "duplicates", "null_values")
_ADDITIVE_COLUMNS = ("n_rows", "n_actors", "duplicates", "null_values")


def ingest_workbooks(
    deliveries: DataFrame, folder: str, *, every: str | None = None
) -> StreamingJob:
    """Append valid workbooks to the ``panel`` and ``totals`` (main table) logs, and invalid ones to ``refused``.

    Each workbook arrives complete, so the job is stateless.
    """
    return _start_ingest_job(
        deliveries, lambda batch_df, batch_id: batch_df, folder, every
    )


def ingest_workbook_folder(
    spark: SparkSession, input_dir: str, folder: str, *, every: str | None = None
) -> StreamingJob:
    """Like `ingest_workbooks`, for xlsx files arriving in ``input_dir``. Zero-byte files are rejected as invalid."""

    def with_empty_files(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return workbooks.with_unscanned_files(
            batch_df, list_batch_files(spark, folder, "workbooks", batch_id)
        )

    return _start_ingest_job(
        workbooks.stream_workbook_folder(spark, input_dir),
        with_empty_files,
        folder,
        every,
    )


def _start_ingest_job(
    deliveries: DataFrame,
    prepare_batch: Callable[[DataFrame, int], DataFrame],
    folder: str,
    every: str | None,
) -> StreamingJob:
    spark = deliveries.sparkSession
    panel, totals, rejected = (
        AppendLog(spark, f"{folder}/{name}") for name in ("panel", "totals", "refused")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sheets = checkpoint(workbooks.extract_sheets(prepare_batch(batch_df, batch_id)))
        validation_df = workbooks.validate_workbooks(sheets)
        panel_df = workbooks.workbook_panels(
            sheets,
            rejected.append(workbooks.rejected_workbooks(validation_df), batch_id),
        )
        run_concurrently(
            spark,
            lambda: panel.append(panel_df, batch_id),
            lambda: totals.append(
                period_totals(panel_df, by=WORKBOOK_MARKET_KEYS), batch_id
            ),
        )

    return StreamingJob(
        [
            create_stream_writer(deliveries, folder, "workbooks", every)
            .foreachBatch(process_batch)
            .start()
        ],
        totals,
    )


def keep_market_summary(
    export: DataFrame, folder: str, *, every: str | None = None
) -> StreamingJob:
    """Maintain the ``summary`` table of totals and growth, and write invalid rows to ``quarantine`` as Parquet.

    The streaming state holds one total per market and quarter. A changed total also affects the growth of later
    quarters, so the full series of each affected market is replaced.
    """
    summary = KeyedTable(
        export.sparkSession, f"{folder}/summary", bucket_by=EXPORT_MARKET_KEYS
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = batch_df = checkpoint(batch_df)
        affected_keys = batch_df.select(*EXPORT_MARKET_KEYS).distinct()
        if summary.exists:
            existing_df = (
                summary.read(affected_keys)
                .select(batch_df.columns)
                .join(affected_keys, list(EXPORT_MARKET_KEYS), "semi")
            )
            totals = existing_df.join(
                batch_df, [*EXPORT_MARKET_KEYS, "quarter"], "anti"
            ).unionByName(batch_df)
        summary.replace(
            affected_keys, with_growth(totals, by=EXPORT_MARKET_KEYS), batch_id
        )

    running_totals = period_totals(tidy_panel(export), by=EXPORT_MARKET_KEYS)
    queries = [
        create_stream_writer(running_totals, folder, "summary", every)
        .outputMode("update")
        .foreachBatch(upsert_batch)
        .start(),
        create_stream_writer(invalid_rows(export), folder, "quarantine", every).start(
            f"{folder}/quarantine", format="parquet"
        ),
    ]
    return StreamingJob(queries, summary)


def _with_first_span(bitmaps: DataFrame, by: Keys) -> DataFrame:
    """Flag the first span of each non-null actor as ``is_first``.

    ``bitmaps`` must already be partitioned by bucket, so the window needs no extra shuffle.
    """
    is_first = (
        F.row_number().over(Window.partitionBy(*by, "actor", PARTITION).orderBy("span"))
        == 1
    )
    return bitmaps.withColumn("is_first", is_first & F.isnotnull("actor")).drop(
        PARTITION
    )


def _actor_counts(bitmaps: DataFrame, by: Keys) -> DataFrame:
    """Aggregate ``bitmaps`` into `_ADDITIVE_COLUMNS` counts and a calendar bitmap per market and span.

    Each ``is_first`` row counts as one actor.
    """
    return bitmaps.groupBy(*by, "span").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_if("is_first").alias("n_actors"),
        F.sum(F.col("n_rows") - F.bit_count("seen")).alias("duplicates"),
        F.sum("null_values").alias("null_values"),
        F.bit_or("seen").alias("seen"),
    )


def _incremental_count_terms(
    batch_df: DataFrame,
    new_counts: DataFrame,
    actors: DataFrame,
    stored_counts: DataFrame,
    by: Keys,
) -> DataFrame:
    """Return rows that sum to the updated counts.

    These are ``stored_counts``, retractions of what the keys in ``batch_df`` previously contributed, and ``new_counts``.
    """
    actor_key = [*by, "actor"]
    span_key = [*by, "actor", "span"]
    columns = [*by, *_ADDITIVE_COLUMNS]
    previous_bitmaps = checkpoint(
        join_lookup(actors, batch_df.select(actor_key).distinct(), actor_key, "semi")
    )
    replaced_bitmaps = join_lookup(
        previous_bitmaps, batch_df.select(span_key), span_key, "semi"
    ).withColumn("is_first", F.lit(False))
    # An actor has already been counted if any of its spans is stored, even one that is not in this batch.
    known_actor_counts = previous_bitmaps.groupBy(*by).agg(
        F.count_distinct("actor").alias("n_actors")
    )
    previous_counts = _actor_counts(replaced_bitmaps, by).unionByName(
        known_actor_counts, allowMissingColumns=True
    )
    retractions = previous_counts.withColumns(
        {name: -F.col(name) for name in _ADDITIVE_COLUMNS}
    )
    return (
        stored_counts.select(columns)
        .unionByName(retractions.select(columns))
        .unionByName(new_counts.select(columns))
    )


def keep_quality_counts(
    panel: DataFrame, folder: str, *, by: Keys = MARKET_KEYS, every: str | None = None
) -> StreamingJob:
    """Maintain the ``quality`` table of exact row, actor, quarter, duplicate and null counts per market.

    The streaming state holds a bitmap of quarters per actor, which detects duplicates however late they arrive.
    It is mirrored in the ``actors`` table and merged per market in ``calendars``. Counts are updated with deltas, so
    each micro-batch reads only the buckets of its own actors rather than their entire markets.
    """
    spark = panel.sparkSession
    calendars, quality = (
        KeyedTable(spark, f"{folder}/{name}", bucket_by=by)
        for name in ("calendars", "quality")
    )
    actors = KeyedTable(spark, f"{folder}/actors", bucket_by=[*by, "actor"])
    if actors.exists and not calendars.exists:
        raise ValueError(
            f"{folder} has actors but no calendars; start the job on a new folder"
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A single shuffle both partitions the bitmaps by bucket and co-locates each actor's rows.
        flagged_df = checkpoint(_with_first_span(actors.arranged(batch_df), by))
        batch_df = flagged_df.drop("is_first")
        count_terms = checkpoint(calendars.arranged(_actor_counts(flagged_df, by)))
        # Include the partition column in the grouping key to avoid reshuffling rows already partitioned by bucket.
        group_key = [*by, PARTITION]
        affected_keys = count_terms.select(group_key).distinct().drop(PARTITION)
        calendar = count_terms.select(*by, "span", "seen")

        def read_affected_rows(table: KeyedTable) -> DataFrame:
            return join_lookup(table.read(affected_keys), affected_keys, by, "semi")

        if calendars.exists:
            combined_df = calendars.arranged(
                calendar.unionByName(read_affected_rows(calendars))
            )
            calendar = checkpoint(
                combined_df.groupBy(*group_key, "span")
                .agg(F.bit_or("seen").alias("seen"))
                .drop(PARTITION)
            )
        calendars.replace(affected_keys, calendar, batch_id)

        if actors.exists:
            incremental_terms = _incremental_count_terms(
                batch_df,
                count_terms,
                actors.read(batch_df),
                read_affected_rows(quality),
                by,
            )
            count_terms = quality.arranged(
                incremental_terms.unionByName(calendar, allowMissingColumns=True)
            )
        count_terms = count_terms.withColumn("n_quarters", F.bit_count("seen"))
        counts = count_terms.groupBy(group_key).agg(
            *[F.sum(name).alias(name) for name in _QUALITY_COLUMNS]
        )
        quality.replace(affected_keys, counts.drop(PARTITION), batch_id)
        # Write the actors table last, because a retried batch must still read the previous bitmaps.
        actors.replace(batch_df.select(*by, "actor", "span"), batch_df, batch_id)

    bitmap_writer = create_stream_writer(
        quarter_bitmaps(panel, by), folder, "quality", every
    )
    return StreamingJob(
        [bitmap_writer.outputMode("update").foreachBatch(upsert_batch).start()], quality
    )
