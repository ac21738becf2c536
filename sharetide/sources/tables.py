"""Schemas and readers for the input tables. Each is a file or folder named ``<name>.parquet`` in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "subscriber_panel": "market_id bigint, actor string, quarter string, subscribers bigint",
    "panel_updates": (
        "update_id bigint, market_id bigint, actor string, quarter string, subscribers bigint, withdrawn boolean, "
        "published_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "export_rows": (
        "actor_label string, country_label string, kpi_label_corporate string, fact_date timestamp_ntz, "
        "kpi_value double"
    ),
    "workbooks": "workbook_id bigint, file_name string, received_at timestamp_ntz, content binary",
    "markets": "market_id bigint, market_name string, country_label string, region_label string",
    "segment_labels": "market_id bigint, actor string, segment int",
    "forest_trees": (
        "tree_id bigint, "
        "nodes array<struct<feature string, threshold double, left_node int, right_node int, counts array<bigint>>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the panel of subscribers per market, actor and quarter."""
    return read_table(spark, data_dir, "subscriber_panel")


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bulk export with an inferred schema so that validation can detect missing columns."""
    return spark.read.parquet(table_path(data_dir, "export_rows"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    # The file source treats a plain path as a folder. A glob pattern can also match a single file.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
