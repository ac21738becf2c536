"""Queries that apply pending updates to the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharetide.operators import revisions
from sharetide.plans import maintenance
from sharetide.queries.structure import CONCENTRATION_SQL
from sharetide.queries.trend import MOMENTUM_SQL
from sharetide.runtime import scratch_folder
from sharetide.sources.tables import read_panel, read_table

MERGED_PANEL_CTE = """
winners AS (
    SELECT * FROM panel_updates
    QUALIFY row_number() OVER (PARTITION BY market_id, actor, quarter ORDER BY published_at DESC, update_id DESC) = 1
), merged AS (
    SELECT market_id, actor, quarter, subscribers, NULL::BIGINT AS update_id
    FROM subscriber_panel ANTI JOIN winners USING (market_id, actor, quarter)
    UNION ALL
    SELECT market_id, actor, quarter, subscribers, update_id FROM winners WHERE NOT withdrawn
)"""

MERGED_MOMENTUM_SQL = MOMENTUM_SQL.replace("subscriber_panel", "merged")
MERGED_CONCENTRATION_SQL = CONCENTRATION_SQL.replace("subscriber_panel", "merged")


def _read_panel_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_panel(spark, data_dir), read_table(spark, data_dir, "panel_updates")


def panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and restated records into the panel and delete withdrawn ones."""
    return maintenance.upsert_panel(
        *_read_panel_and_updates(spark, data_dir), scratch_folder(spark, "merged-panel")
    )


PANEL_UPSERT_SQL = f"WITH {MERGED_PANEL_CTE} SELECT * FROM merged"


def refresh_market_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored totals, growth and concentration metrics after refreshing the markets that have updates."""
    return maintenance.refresh_market_metrics(
        *_read_panel_and_updates(spark, data_dir), scratch_folder(spark, "metrics")
    )


REFRESH_MARKET_METRICS_SQL = f"""WITH {MERGED_PANEL_CTE}
SELECT *, market_id IN (SELECT market_id FROM panel_updates) AS refreshed
FROM ({MERGED_MOMENTUM_SQL}) JOIN ({MERGED_CONCENTRATION_SQL}) USING (market_id, quarter)"""


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time market totals as of each month end."""
    return revisions.restatement_history(*_read_panel_and_updates(spark, data_dir))


RESTATEMENT_HISTORY_SQL = """
WITH dated AS (SELECT *, strftime(received_at, '%Y-%m') AS month FROM panel_updates), months AS (
    SELECT market_id, quarter, month AS known_month, count(DISTINCT update_id) AS n_updates FROM dated GROUP BY ALL
), winners AS (
    SELECT * FROM months JOIN dated USING (market_id, quarter) WHERE month <= known_month
    QUALIFY row_number() OVER (
        PARTITION BY market_id, quarter, known_month, actor ORDER BY published_at DESC, update_id DESC) = 1
), known AS (
    SELECT market_id, quarter, known_month, n_updates, if(withdrawn, 0, subscribers) AS subscribers FROM winners
    UNION ALL
    SELECT market_id, quarter, known_month, n_updates, subscribers
    FROM months JOIN subscriber_panel USING (market_id, quarter)
    ANTI JOIN winners USING (market_id, quarter, known_month, actor)
), totals AS (
    SELECT market_id, quarter, known_month, n_updates, coalesce(sum(subscribers), 0) AS total FROM known GROUP BY ALL
), stored AS (SELECT market_id, quarter, sum(subscribers) AS stored_total FROM subscriber_panel GROUP BY ALL)
SELECT market_id, quarter, known_month, total::BIGINT AS total_subscribers,
       (total - coalesce(lag(total) OVER (PARTITION BY market_id, quarter ORDER BY known_month), stored_total, 0))
           ::BIGINT AS revision,
       n_updates
FROM totals LEFT JOIN stored USING (market_id, quarter)"""
