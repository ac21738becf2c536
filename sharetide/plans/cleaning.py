"""Clean a stored panel: standardize actor names, deduplicate rows, and quarantine conflicting or missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetide.conventions import MARKET_KEYS, Keys
from sharetide.operators.groups import (
    join_lookup_salted,
    repartition_for_grouping,
    materialize_lookup,
)
from sharetide.operators.quality import actor_name_variants
from sharetide.runtime import run_concurrently
from sharetide.sources.store import publishing


def clean_panel(
    panel: DataFrame, out_dir: str, quarantine_dir: str, *, by: Keys = MARKET_KEYS
) -> DataFrame:
    """Standardize actor names, deduplicate identical rows, and return the ``status`` of every resulting key.

    A key is ``conflicting`` if its values differ (null counts as distinct from any number), ``missing`` if all are
    null, and ``ok`` otherwise. Conflicts are never resolved by summing or picking a value. Valid keys are written to
    ``panel`` under ``out_dir``. The original input rows for all other keys are written to ``rows`` under
    ``quarantine_dir``, along with a ``reason``. A rerun overwrites both.
    """
    spark = panel.sparkSession
    key_cols = [*by, "usual_actor", "quarter"]
    variants = materialize_lookup(actor_name_variants(panel, by=by).drop("n_rows"))
    standardized = join_lookup_salted(panel, variants, [*by, "actor"], "left")
    standardized = standardized.withColumn(
        "usual_actor", F.coalesce("usual_actor", "actor")
    )

    values_match = (F.count("subscribers") == F.count("*")) & (
        F.min("subscribers") == F.max("subscribers")
    )
    status = (
        F.when(F.count("subscribers") == 0, "missing")
        .when(values_match, "ok")
        .otherwise("conflicting")
    )
    repartitioned = repartition_for_grouping(
        standardized, key_cols, sized_by=panel.withColumnRenamed("actor", "usual_actor")
    )
    key_statuses = repartitioned.groupBy(*key_cols).agg(
        F.when(values_match, F.max("subscribers")).alias("subscribers"),
        status.alias("status"),
        F.count("*").alias("source_rows"),
        F.count_if(F.col("actor") != F.col("usual_actor")).alias("respelled_rows"),
    )
    with publishing(spark, out_dir) as output_run, publishing(
        spark, quarantine_dir
    ) as quarantine_run:
        key_statuses = output_run.write(
            "keys", key_statuses.withColumnRenamed("usual_actor", "actor")
        )
        invalid_keys = (
            key_statuses.filter("status != 'ok'")
            .select(*by, "actor", "quarter", "status")
            .toDF(*key_cols, "reason")
        )
        valid_rows = key_statuses.filter("status = 'ok'").select(
            *by, "actor", "quarter", "subscribers"
        )
        run_concurrently(
            spark,
            lambda: output_run.write("panel", valid_rows),
            lambda: quarantine_run.write(
                "rows",
                join_lookup_salted(
                    standardized, materialize_lookup(invalid_keys), key_cols
                ),
            ),
        )
    return key_statuses
