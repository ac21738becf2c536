"""Queries that validate and ingest the bulk export and the delivered workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharetide.plans import ingest, maintenance
from sharetide.runtime import scratch_folder
from sharetide.sources import export, workbooks
from sharetide.sources.tables import read_export, read_table

IS_VALID_ROW = """coalesce(
    actor_label IS NOT NULL AND country_label IS NOT NULL AND kpi_label_corporate IS NOT NULL AND fact_date IS NOT NULL
    AND isfinite(kpi_value) AND abs(kpi_value) < 2 ** 63, false)"""

VALID_ROWS_SQL = f"""
SELECT country_label, kpi_label_corporate, actor_label AS actor,
       printf('%04dQ%d', year(fact_date), quarter(fact_date)) AS quarter,
       try_cast(trunc(kpi_value) AS BIGINT) AS subscribers, fact_date, kpi_value
FROM export_rows WHERE {IS_VALID_ROW}"""


def validate_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values for each export market and flag whether it passes validation."""
    return export.validate_export(read_export(spark, data_dir))


VALIDATE_EXPORT_SQL = f"""
SELECT country_label, kpi_label_corporate, count(*) AS n_rows,
       count(*) FILTER (kpi_value IS NULL OR isnan(kpi_value)) AS missing_values,
       count(*) FILTER (NOT isnan(kpi_value) AND abs(kpi_value) >= 2 ** 63) AS out_of_range,
       count(*) - count(actor_label) AS null_actors, count(*) - count(fact_date) AS null_dates,
       count(*) FILTER (NOT {IS_VALID_ROW}) AS bad_rows, bad_rows = 0 AS accepted
FROM export_rows GROUP BY country_label, kpi_label_corporate"""


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the bulk export into a panel table."""
    return ingest.load_panel(
        read_export(spark, data_dir), scratch_folder(spark, "export-panel")
    )


LOAD_PANEL_SQL = f"SELECT * EXCLUDE (fact_date, kpi_value) FROM ({VALID_ROWS_SQL})"


def quarter_end_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bulk export to the latest valid record per market, actor and quarter."""
    return export.quarter_end_panel(read_export(spark, data_dir))


QUARTER_END_PANEL_SQL = f"""
SELECT country_label, kpi_label_corporate, actor, quarter, fact_date, subscribers, count(*) OVER k AS source_rows
FROM ({VALID_ROWS_SQL}) WINDOW k AS (PARTITION BY country_label, kpi_label_corporate, actor, quarter)
QUALIFY row_number() OVER (k ORDER BY fact_date DESC, kpi_value DESC) = 1"""


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Data sheets of all workbooks into one typed table."""
    return ingest.scan_workbooks(
        read_table(spark, data_dir, "workbooks"), scratch_folder(spark, "workbook-scan")
    )


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each delivered workbook."""
    sheets = workbooks.extract_sheets(read_table(spark, data_dir, "workbooks"))
    return workbooks.validate_workbooks(sheets).drop("file_name", "received_at")


def load_workbook_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid workbooks into a panel table."""
    deliveries = read_table(spark, data_dir, "workbooks")
    return ingest.load_workbook_panels(
        deliveries, scratch_folder(spark, "workbook-panels")
    )


def merge_workbook_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge workbook deliveries, keeping the rows from the latest accepted delivery of each file."""
    deliveries = read_table(spark, data_dir, "workbooks")
    return maintenance.merge_workbook_deliveries(
        deliveries, scratch_folder(spark, "deliveries")
    )
