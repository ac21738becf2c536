"""End-to-end analysis and reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetide.conventions import MARKET_KEYS
from sharetide.plans import documents, report
from sharetide.queries.inputs import read_analyst_labels
from sharetide.runtime import scratch_folder
from sharetide.sources.tables import read_export, read_panel, read_table


def build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all analysis results for the bulk export and return summary metrics per market."""
    report_dir = scratch_folder(spark, "export-report")
    return report.build_report(
        read_export(spark, data_dir), f"{report_dir}/work", f"{report_dir}/published"
    )


def analyze_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all analysis results for each delivered workbook and return its status and summary metrics."""
    report_dir = scratch_folder(spark, "workbook-report")
    deliveries = read_table(spark, data_dir, "workbooks")
    return report.analyze_workbooks(
        deliveries, f"{report_dir}/work", f"{report_dir}/published"
    ).drop("file_name")


def metrics_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON metrics document for each market in the panel and return all document values."""
    panel = read_panel(spark, data_dir)
    labels = read_analyst_labels(spark, data_dir)
    return documents.publish_metrics_documents(
        panel, labels, scratch_folder(spark, "documents")
    )


def fetch_metrics_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the panel's metrics documents, then fetch one for each market in the panel or the markets table."""
    panel = read_panel(spark, data_dir)
    documents_dir = scratch_folder(spark, "documents")
    documents.publish_metrics_documents(
        panel, read_analyst_labels(spark, data_dir), documents_dir, keep_entries=False
    )
    requested_markets = panel.select(*MARKET_KEYS).union(
        read_table(spark, data_dir, "markets").select(*MARKET_KEYS)
    )
    return documents.fetch_documents(documents_dir, requested_markets)


def analyze_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each actor's quarterly subscribers across markets and return all values in the worldwide metrics document."""
    non_null_rows = read_panel(spark, data_dir).filter(F.isnotnull("subscribers"))
    worldwide_panel = non_null_rows.groupBy("actor", "quarter").agg(
        F.sum("subscribers").alias("subscribers")
    )
    return report.analyze_panel(
        worldwide_panel, scratch_folder(spark, "worldwide-report")
    )
