"""Incrementally update stored tables as values are restated and workbooks are redelivered.

Each job first records its input, then derives its table from the full history, resolving conflicts by taking a maximum.
The jobs are therefore idempotent and independent of input order and batching, and an interrupted run can be retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetide.conventions import MARKET_KEYS, WORKBOOK_MARKET_KEYS, Keys
from sharetide.operators.groups import join_lookup, materialize_lookup
from sharetide.operators.revisions import apply_updates, winning_updates
from sharetide.operators.sieve import only_keys
from sharetide.operators.structure import market_metrics
from sharetide.runtime import checkpoint, run_concurrently
from sharetide.sources import workbooks
from sharetide.sources.export import panel_columns
from sharetide.sources.store import KeyedTable, AppendLog

_SERIES_KEY = (*MARKET_KEYS, "actor")
_PANEL_KEY = (*_SERIES_KEY, "quarter")


class RevisedPanel:
    """A merge-on-read view of a base ``panel`` and the update log in ``<folder>/updates``.

    ``scope`` lists the key columns by which results are recomputed, such as market, or market and quarter. The panel
    is copied to ``<folder>/base`` on first use. Both tables are bucketed by the scope columns, so each batch reads only
    the affected buckets.
    """

    def __init__(self, panel: DataFrame, folder: str, scope: Keys) -> None:
        self._scope = scope
        self._updates = _open_update_log(panel.sparkSession, folder, scope)
        self._base = KeyedTable(panel.sparkSession, f"{folder}/base", bucket_by=scope)
        if not self._base.exists:
            self._base.overwrite(panel)

    def revise(
        self, updates: DataFrame, batch_id: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Append ``updates`` to the log. Returns the affected scope keys and all current rows for those keys."""
        affected_keys = materialize_lookup(
            self._updates.append(winning_updates(updates), batch_id)
            .select(*self._scope)
            .distinct()
        )
        base, logged_updates = run_concurrently(
            updates.sparkSession,
            lambda: only_keys(
                self._base.read(affected_keys.rows), affected_keys, self._scope
            ),
            lambda: only_keys(
                self._updates.read(affected_keys.rows), affected_keys, self._scope
            ),
        )
        return affected_keys.rows, apply_updates(base, logged_updates)


def _open_update_log(spark: SparkSession, folder: str, bucket_by: Keys) -> AppendLog:
    """Open the log of each batch's `winning_updates`. Deletes are kept as tombstones so older updates can't undo them."""
    return AppendLog(
        spark, f"{folder}/updates", fold=winning_updates, bucket_by=bucket_by
    )


def upsert_panel(panel: DataFrame, updates: DataFrame, folder: str) -> DataFrame:
    """Merge ``updates`` into ``<folder>/panel``, initializing it from ``panel`` on the first run.

    Later runs write only the updated keys.
    """
    update_log = _open_update_log(panel.sparkSession, folder, _SERIES_KEY)
    target = KeyedTable(panel.sparkSession, f"{folder}/panel", bucket_by=_SERIES_KEY)
    affected_keys = update_log.append(winning_updates(updates)).select(*_PANEL_KEY)
    if target.exists:
        target.replace(
            affected_keys,
            apply_updates(
                panel.limit(0),
                join_lookup(
                    update_log.read(affected_keys), affected_keys, _PANEL_KEY, "semi"
                ),
            ),
        )
    else:
        target.overwrite(apply_updates(panel, update_log.read()))
    return target.read()


def refresh_market_metrics(
    panel: DataFrame, updates: DataFrame, folder: str
) -> DataFrame:
    """Refresh ``<folder>/metrics``, recomputing and rewriting only the markets affected by ``updates``.

    The first run initializes the table from ``panel``. ``refreshed`` flags the markets updated by any run.
    """
    metrics = KeyedTable(panel.sparkSession, f"{folder}/metrics")

    def initialize_table() -> None:
        if not metrics.exists:
            metrics.overwrite(
                market_metrics(panel).withColumn("refreshed", F.lit(False))
            )

    def revise_markets() -> tuple[DataFrame, DataFrame]:
        return RevisedPanel(panel, folder, MARKET_KEYS).revise(updates)

    _, (affected_markets, revised_rows) = run_concurrently(
        panel.sparkSession, initialize_table, revise_markets
    )
    metrics.replace(
        affected_markets,
        market_metrics(revised_rows).withColumn("refreshed", F.lit(True)),
    )
    return metrics.read()


def merge_workbook_deliveries(deliveries: DataFrame, folder: str) -> DataFrame:
    """Merge the latest valid delivery of each file name into ``<folder>/panel``, breaking ties by highest workbook ID.

    That delivery replaces all of the file's existing rows. Rejected deliveries replace nothing. Every delivery's
    validation result is recorded in ``<folder>/deliveries``, and rejected ones are also listed in ``<folder>/refused``.
    """
    spark = deliveries.sparkSession
    history, rejected = (
        KeyedTable(spark, f"{folder}/{name}") for name in ("deliveries", "refused")
    )
    panel = KeyedTable(spark, f"{folder}/panel", bucket_by=["file_name"])
    sheets = checkpoint(workbooks.extract_sheets(deliveries))
    validation_results = checkpoint(workbooks.validate_workbooks(sheets))
    batch_keys = validation_results.select(*WORKBOOK_MARKET_KEYS)
    run_concurrently(
        spark,
        lambda: history.replace(batch_keys, validation_results),
        lambda: rejected.replace(
            batch_keys, workbooks.rejected_workbooks(validation_results)
        ),
    )
    latest_deliveries = (
        history.read()
        .filter(F.col("status") == "ok")
        .groupBy("file_name")
        .agg(
            F.max_by("workbook_id", F.struct("received_at", "workbook_id")).alias(
                "workbook_id"
            )
        )
        .join(batch_keys, "workbook_id", "semi")
    )
    rows = join_lookup(
        workbooks.sheet_rows(sheets), latest_deliveries, WORKBOOK_MARKET_KEYS
    )
    panel.replace(
        latest_deliveries.select("file_name"),
        rows.select("file_name", "workbook_id", *panel_columns()),
    )
    return panel.read()
