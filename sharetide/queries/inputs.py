"""Input loaders and path helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharetide.operators.features import actor_features
from sharetide.operators.segments import with_segments
from sharetide.runtime import shared_folder
from sharetide.sources.tables import read_panel, read_table


def quarantine_folder(spark: SparkSession, query_name: str) -> str:
    """Return the directory where a built-in query publishes rejected keys or rows; open it with `current_run`."""
    return f"{shared_folder(spark)}/sharetide/quarantine/{query_name}"


def load_actor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the panel and compute features for every fully observed actor."""
    return actor_features(read_panel(spark, data_dir))


def read_analyst_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the segment labels that analysts manually assigned to the panel's actors."""
    return read_table(spark, data_dir, "segment_labels")


def load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows that have an analyst-assigned segment label."""
    return with_segments(
        load_actor_features(spark, data_dir), read_analyst_labels(spark, data_dir)
    )
