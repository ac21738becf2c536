"""Streaming jobs that apply new, restated and withdrawn figures, handling replayed and late messages.

An update can retract one of the largest values, so top-N rankings and ratios cannot be updated from their own state
alone. Instead, each micro-batch is appended to a log, and the affected keys are recomputed from their buckets of the
panel and that log. The log is a table rather than streaming state because a large market would not fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sharetide.conventions import MARKET_KEYS, DEFAULT_TOP_N, Keys
from sharetide.operators.cohort import cohort, top_gainers_by_market
from sharetide.operators.groups import join_lookup
from sharetide.operators.reshape import filter_quarters
from sharetide.operators.revisions import VERSION_COLUMNS, get_latest_versions
from sharetide.operators.structure import concentration, highly_concentrated
from sharetide.plans.maintenance import RevisedPanel
from sharetide.sources.store import KeyedTable, AppendLog
from sharetide.streaming.job import StreamingJob, create_stream_writer


def keep_latest_figures(
    updates: DataFrame, folder: str, *, every: str | None = None
) -> StreamingJob:
    """Maintain the ``figures`` table with the latest version and the version count of each updated key."""
    key = [*MARKET_KEYS, "actor", "quarter"]
    versions = AppendLog(
        updates.sparkSession,
        f"{folder}/versions",
        fold=lambda df: df.distinct(),
        bucket_by=key[:-1],
    )
    figures = KeyedTable(updates.sparkSession, f"{folder}/figures", bucket_by=key[:-1])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys = (
            versions.append(
                batch_df.select(*key, *VERSION_COLUMNS).distinct(), batch_id
            )
            .select(*key)
            .distinct()
        )
        figures.replace(
            affected_keys,
            get_latest_versions(
                join_lookup(versions.read(affected_keys), affected_keys, key, "semi")
            ),
            batch_id,
        )

    return StreamingJob(
        [
            create_stream_writer(updates, folder, "figures", every)
            .foreachBatch(upsert_batch)
            .start()
        ],
        figures,
    )


def _maintain_derived_table(
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame],
    recompute_by: Keys,
    panel: DataFrame,
    updates: DataFrame,
    folder: str,
    every: str | None,
) -> StreamingJob:
    """Recompute the rows of ``table`` with ``transform`` for the ``recompute_by`` keys affected by each micro-batch."""
    revised_panel = RevisedPanel(panel, folder, recompute_by)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys, revised_df = revised_panel.revise(batch_df, batch_id)
        table.replace(affected_keys, transform(revised_df), batch_id)

    return StreamingJob(
        [
            create_stream_writer(updates, folder, "updates", every)
            .foreachBatch(upsert_batch)
            .start()
        ],
        table,
    )


def maintain_concentration(
    panel: DataFrame, updates: DataFrame, folder: str, *, every: str | None = None
) -> StreamingJob:
    """Maintain the ``concentration`` table for each market and quarter of ``panel`` that receives an update."""

    def compute_concentration(df: DataFrame) -> DataFrame:
        return concentration(df).withColumn(
            "highly_concentrated", highly_concentrated()
        )

    table = KeyedTable(
        panel.sparkSession, f"{folder}/concentration", bucket_by=MARKET_KEYS
    )
    return _maintain_derived_table(
        table,
        compute_concentration,
        [*MARKET_KEYS, "quarter"],
        panel,
        updates,
        folder,
        every,
    )


def maintain_top_gainers(
    panel: DataFrame,
    updates: DataFrame,
    folder: str,
    *,
    start: str,
    end: str,
    top: int = DEFAULT_TOP_N,
    every: str | None = None,
) -> StreamingJob:
    """Maintain the ``gainers`` table with each market's ``top`` gainers from ``start`` to ``end``.

    The table is initialized from ``panel``. Restatements of ``start`` are applied too, and actors that drop out of the
    ranking are deleted.
    """

    def compute_top_gainers(df: DataFrame) -> DataFrame:
        gainers = top_gainers_by_market(cohort(df, start=start, end=end), top=top)
        return gainers.select(*MARKET_KEYS, "position", "actor", "net_adds")

    table = KeyedTable(panel.sparkSession, f"{folder}/gainers", bucket_by=MARKET_KEYS)
    panel, updates = (filter_quarters(df, [start, end]) for df in (panel, updates))
    if not table.exists:
        table.overwrite(compute_top_gainers(panel))
    return _maintain_derived_table(
        table, compute_top_gainers, MARKET_KEYS, panel, updates, folder, every
    )
