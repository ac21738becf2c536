"""Streaming jobs that process all files currently available in the data directory and then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharetide.queries.ingest import VALID_ROWS_SQL
from sharetide.queries.quality import QC_REPORT_SQL
from sharetide.queries.revisions import MERGED_CONCENTRATION_SQL, MERGED_PANEL_CTE
from sharetide.runtime import scratch_folder
from sharetide.sources.tables import read_panel, stream_table
from sharetide.streaming import ingest, revisions


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workbook stream and return the quarterly totals of each valid workbook."""
    deliveries = stream_table(spark, data_dir, "workbooks")
    return ingest.ingest_workbooks(
        deliveries, scratch_folder(spark, "workbook-stream")
    ).result()


def stream_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bulk export and return subscriber totals and growth per market and quarter."""
    export = stream_table(spark, data_dir, "export_rows")
    return ingest.keep_market_summary(
        export, scratch_folder(spark, "summary-stream")
    ).result()


STREAM_MARKET_SUMMARY_SQL = f"""
SELECT *, total_subscribers / nullif(lag(total_subscribers, 1) OVER w, 0) - 1 AS qoq_growth,
       total_subscribers / nullif(lag(total_subscribers, 4) OVER w, 0) - 1 AS yoy_growth
FROM (SELECT country_label, kpi_label_corporate, quarter, sum(subscribers)::BIGINT AS total_subscribers,
             count(*) AS active_actors
      FROM ({VALID_ROWS_SQL}) GROUP BY ALL)
WINDOW w AS (PARTITION BY country_label, kpi_label_corporate ORDER BY quarter)"""


def stream_qc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the panel and return data quality counts per market."""
    panel = stream_table(spark, data_dir, "subscriber_panel")
    return ingest.keep_quality_counts(
        panel, scratch_folder(spark, "quality-stream")
    ).result()


STREAM_QC_REPORT_SQL = f"SELECT market_id, n_rows, n_actors, n_quarters, duplicates, null_values FROM ({QC_REPORT_SQL})"


def stream_latest_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream panel updates and return the latest record for each updated key."""
    updates = stream_table(spark, data_dir, "panel_updates")
    return revisions.keep_latest_figures(
        updates, scratch_folder(spark, "figures-stream")
    ).result()


STREAM_LATEST_FIGURES_SQL = f"""WITH {MERGED_PANEL_CTE}
SELECT market_id, actor, quarter, update_id, published_at, withdrawn, if(withdrawn, NULL, subscribers) AS subscribers,
       n_versions
FROM winners
JOIN (SELECT market_id, actor, quarter, count(DISTINCT update_id) AS n_versions FROM panel_updates GROUP BY ALL)
USING (market_id, actor, quarter)"""


def stream_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream panel updates and return concentration metrics for each updated market and quarter."""
    panel = read_panel(spark, data_dir)
    updates = stream_table(spark, data_dir, "panel_updates")
    return revisions.maintain_concentration(
        panel, updates, scratch_folder(spark, "concentration-stream")
    ).result()


STREAM_CONCENTRATION_SQL = f"""WITH {MERGED_PANEL_CTE}
SELECT *, hhi > 2500 + 1e-6 AS highly_concentrated
FROM ({MERGED_CONCENTRATION_SQL}) SEMI JOIN panel_updates USING (market_id, quarter)"""


def stream_top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream panel updates and return each market's top 12 gainers from 2022Q4 to 2023Q1."""
    panel = read_panel(spark, data_dir)
    updates = stream_table(spark, data_dir, "panel_updates")
    work_dir = scratch_folder(spark, "gainers-stream")
    return revisions.maintain_top_gainers(
        panel, updates, work_dir, start="2022Q4", end="2023Q1"
    ).result()


STREAM_TOP_GAINERS_SQL = f"""WITH {MERGED_PANEL_CTE}, gains AS (
    SELECT market_id, actor,
           max(subscribers) FILTER (quarter = '2023Q1') - max(subscribers) FILTER (quarter = '2022Q4') AS net_adds
    FROM merged WHERE quarter IN ('2022Q4', '2023Q1') GROUP BY market_id, actor HAVING count(*) = 2 AND net_adds > 0
)
SELECT market_id, row_number() OVER (PARTITION BY market_id ORDER BY net_adds DESC, actor) AS position, actor, net_adds
FROM gains QUALIFY position <= 12"""
