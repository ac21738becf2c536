"""Apply inserts, restatements and withdrawals to a panel.

For each key, the most recently published update takes precedence, with ties broken by the highest id. Taking a maximum
gives the same result for any ordering, batching or replay of the updates, which makes the jobs built on it idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetide.conventions import MARKET_KEYS, Keys
from sharetide.functions.arithmetic import zero_if_null
from sharetide.operators.groups import join_lookup_salted, materialize_lookup
from sharetide.operators.sieve import without_keys

VERSION_COLUMNS = ("published_at", "update_id", "withdrawn", "subscribers")


def _latest_version() -> Column:
    return F.max(F.struct(*VERSION_COLUMNS)).alias("winner")


def winning_updates(updates: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Return the latest update per key. Withdrawals are kept as tombstones so late, older updates cannot undo them."""
    key_cols = [*by, "actor", "quarter"]
    return (
        updates.groupBy(*key_cols).agg(_latest_version()).select(*key_cols, "winner.*")
    )


def get_latest_versions(updates: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Return the latest version and version count for each updated key. Replayed updates are deduplicated."""
    key_cols = [*by, "actor", "quarter"]
    return (
        updates.select(*key_cols, *VERSION_COLUMNS)
        .distinct()
        .groupBy(*key_cols)
        .agg(_latest_version(), F.count("*").alias("n_versions"))
        .select(
            *key_cols,
            "winner.update_id",
            "winner.published_at",
            "winner.withdrawn",
            F.when(~F.col("winner.withdrawn"), F.col("winner.subscribers")).alias(
                "subscribers"
            ),
            "n_versions",
        )
    )


def apply_updates(
    panel: DataFrame, updates: DataFrame, *, by: Keys = MARKET_KEYS
) -> DataFrame:
    """Upsert each key's latest update into the panel, replacing all its rows, or delete the key if withdrawn.

    Other rows are unchanged and have a null ``update_id``.
    """
    key_cols = [*by, "actor", "quarter"]
    latest_updates = materialize_lookup(
        winning_updates(updates, by=by).drop("published_at")
    )
    unchanged = without_keys(panel, latest_updates, key_cols)
    upserts = latest_updates.rows.filter(~F.col("withdrawn")).select(
        *key_cols, "subscribers", "update_id"
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def restatement_history(
    panel: DataFrame, updates: DataFrame, *, by: Keys = MARKET_KEYS
) -> DataFrame:
    """Return each quarter's total as of the end of every month in which it got updates, and that month's revision.

    Historical snapshots are not rebuilt. Each key contributes the delta between its successive latest versions, and
    its stored rows are subtracted in the month of its first update; the totals are running sums of those deltas.
    """
    key_cols = [*by, "actor", "quarter"]
    period_keys = [*by, "quarter"]
    month = F.date_format(F.col("received_at").cast("date"), "yyyy-MM").alias(
        "known_month"
    )
    versions = updates.select(*key_cols, *VERSION_COLUMNS, month)

    key_window = Window.partitionBy(*key_cols).orderBy("known_month")
    value = zero_if_null(
        F.when(~F.col("winner.withdrawn"), F.col("winner.subscribers"))
    )
    update_deltas = (
        versions.distinct()
        .groupBy(*key_cols, "known_month")
        .agg(_latest_version(), F.count("*").alias("n_updates"))
        .withColumn("winner", F.max("winner").over(key_window))
        .select(
            *period_keys,
            "known_month",
            "n_updates",
            (value - F.lag(value, 1, 0).over(key_window)).alias("added"),
        )
    )
    first_updates = versions.groupBy(*key_cols).agg(
        F.min("known_month").alias("known_month")
    )
    baseline = join_lookup_salted(panel, first_updates, key_cols, "left").select(
        *period_keys, "known_month", "subscribers"
    )

    # Stored rows that are never updated have a null month: they count towards the total and are never subtracted.
    monthly_revisions = (
        update_deltas.unionByName(baseline, allowMissingColumns=True)
        .groupBy(*period_keys, "known_month")
        .agg(
            *[
                zero_if_null(F.sum(name)).alias(name)
                for name in ("added", "subscribers", "n_updates")
            ]
        )
        .withColumn(
            "revision",
            F.when(F.isnotnull("known_month"), F.col("added") - F.col("subscribers")),
        )
    )
    baseline_total = F.sum("subscribers").over(Window.partitionBy(*period_keys))
    cumulative_revision = F.sum("revision").over(
        Window.partitionBy(*period_keys).orderBy("known_month")
    )
    return monthly_revisions.select(
        *period_keys,
        "known_month",
        (baseline_total + cumulative_revision).alias("total_subscribers"),
        "revision",
        "n_updates",
    ).filter(F.isnotnull("known_month"))
