"""Write and read one JSON metrics document per market.

A run's ``documents`` table has the market key columns, ``part`` and ``text``. Concatenating a market's parts in order
yields its document. Most documents have one part. Very large ones are split so that no task has to hold one in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from itertools import chain

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from sharetide.conventions import (
    DEFAULT_ANCHORS,
    MARKET_KEYS,
    DEFAULT_TOP_N,
    Anchors,
    Keys,
)
from sharetide.functions.arithmetic import zero_if_null
from sharetide.operators.cohort import comparison_from_series
from sharetide.operators.documents import (
    CONTAINER_KEYS,
    ENTRIES_PER_ACTOR,
    ENTRY_ORDER,
    FRAGMENT_ORDER,
    MarketResults,
    document_entries,
    document_fragments,
    document_values,
    max_document_entries,
)
from sharetide.operators.features import features_from_series
from sharetide.operators.groups import (
    join_lookup,
    repartition_for_grouping,
    materialize_lookup,
    number_rows,
    split_by_size,
)
from sharetide.operators.ledgers import share_shift_from_actors, waterfall_from_actors
from sharetide.operators.quality import coverage_from_series, qc_from_series
from sharetide.operators.segments import with_segments
from sharetide.operators.series import actor_series
from sharetide.operators.structure import market_metrics
from sharetide.runtime import checkpoint, rows_per_task, run_concurrently, stored
from sharetide.sources.store import Run, current_run, resolve_hadoop_path, publishing

_SUMMARY_SCHEMA = (
    "qc struct<n_actors bigint, quarters array<string>>, clusters struct<k int>"
)


def write_documents(
    entries: DataFrame,
    run: Run,
    by: Keys,
    *,
    actors: DataFrame | None = None,
    n_entries: int | None = None,
    keep_entries: bool = False,
) -> DataFrame:
    """Render `document_entries` to the run's ``documents`` table, with at most `rows_per_task` fragments per part.

    A market that fits in one task is numbered and rendered there after a single shuffle. ``actors`` (one row per
    market and actor) is used to identify those markets without scanning the entries. If all markets are known to fit,
    pass ``n_entries``, an upper bound on the entry count, to avoid materializing the entries to count and split them.

    Returns the entries, each with its ``position`` in its container. With ``keep_entries`` they are persisted to
    executor disk until the session's cache is cleared, so reading them doesn't repeat the shuffle and row numbering.
    """
    container_keys = [*by, *CONTAINER_KEYS]
    max_rows = rows_per_task(run.spark)

    def add_position(df: DataFrame, partition_by: Keys, order_by: Keys) -> DataFrame:
        return df.withColumn(
            "position",
            F.row_number()
            .over(Window.partitionBy(*partition_by).orderBy(*order_by))
            .cast("long"),
        )

    def concat_fragments(fragments: DataFrame) -> DataFrame:
        part = F.floor((F.col("position") - 1) / max_rows).alias("part")
        sorted_fragments = F.sort_array(F.collect_list(F.struct("position", "text")))
        return fragments.groupBy(*by, part).agg(
            F.array_join(sorted_fragments["text"], "").alias("text")
        )

    small, large = entries, None
    if n_entries is None:
        observation = Observation()
        size_threshold = max_rows if actors is None else max_rows // ENTRIES_PER_ACTOR
        entries = stored(entries.observe(observation, F.count("*").alias("n_rows")))
        small, large = split_by_size(entries, by, size_threshold, sized_by=actors)
        n_entries = observation.get["n_rows"]
    numbered = add_position(
        repartition_for_grouping(small, by, n_rows=n_entries),
        container_keys,
        ENTRY_ORDER,
    )
    if keep_entries:
        # Unlike stored(), persist() preserves the partitioning by market, so rendering needs no extra shuffle.
        numbered = numbered.persist(StorageLevel.DISK_ONLY)
    parts = concat_fragments(
        add_position(document_fragments(numbered, by=by), by, FRAGMENT_ORDER)
    )
    if large is not None:
        # Distributed row numbering takes several passes, so materialize to avoid rescanning all markets on each one.
        large = stored(number_rows(stored(large), container_keys, ENTRY_ORDER))
        fragments = number_rows(
            document_fragments(large, by=by), by, FRAGMENT_ORDER, sized_by=large
        )
        numbered = numbered.unionByName(large)
        parts = parts.unionByName(concat_fragments(fragments))
    run.write("documents", parts.sortWithinPartitions(*by, "part"))
    return numbered


def _qc_report_with_max_entries(
    series: DataFrame, by: Keys
) -> tuple[DataFrame, int | None]:
    """Return the materialized quality report and the sum of `max_document_entries` over all markets.

    The sum is None if any market is too large for a single task.
    """
    observation = Observation()
    max_actors = zero_if_null(F.max("n_actors")).alias("largest")
    n_entries = zero_if_null(F.sum(max_document_entries())).alias("n_entries")
    report = stored(
        qc_from_series(series, by).observe(observation, max_actors, n_entries)
    )
    all_markets_fit = (
        observation.get["largest"]
        <= rows_per_task(series.sparkSession) // ENTRIES_PER_ACTOR
    )
    return report, observation.get["n_entries"] if all_markets_fit else None


def publish_metrics_documents(
    panel: DataFrame,
    labels: DataFrame,
    out_dir: str,
    *,
    by: Keys = MARKET_KEYS,
    anchors: Anchors = DEFAULT_ANCHORS,
    top: int = DEFAULT_TOP_N,
    keep_entries: bool = True,
) -> DataFrame:
    """Write each market's document using the given segment ``labels``, and return all values in the documents.

    See `write_documents` for ``keep_entries``. Disable it if the returned values will not be read.
    """
    series, quarterly_metrics = run_concurrently(
        panel.sparkSession,
        lambda: checkpoint(actor_series(panel, by=by, anchors=anchors)),
        lambda: checkpoint(market_metrics(panel, by=by)),
    )
    comparison = comparison_from_series(series)
    qc_report, n_entries = _qc_report_with_max_entries(series, by)
    results = MarketResults(
        qc_report=qc_report,
        actor_coverage=coverage_from_series(series, by),
        momentum=quarterly_metrics,
        concentration=quarterly_metrics,
        net_adds=waterfall_from_actors(comparison, by, top, sized_by=series),
        share_shift=share_shift_from_actors(comparison, by, top),
        segments=checkpoint(
            with_segments(features_from_series(series, by, anchors), labels, by=by)
        ),
    )
    entries = document_entries(results, by=by, columns=anchors.feature_columns)
    with publishing(panel.sparkSession, out_dir) as run:
        entries = write_documents(
            entries,
            run,
            by,
            actors=series,
            n_entries=n_entries,
            keep_entries=keep_entries,
        )
    return document_values(entries, by=by)


def fetch_documents(out_dir: str, markets: DataFrame) -> DataFrame:
    """Return the stored ``document``, a ``found`` flag and summary counts for each distinct row of ``markets``.

    Each row holds an entire document. Use `export_document` for documents larger than a few hundred megabytes.
    """
    by = markets.columns
    requested = materialize_lookup(markets.distinct())
    parts = current_run(markets.sparkSession, out_dir).read("documents")
    if requested.n_rows is not None:
        parts = join_lookup(parts, requested, by, "semi")
    # Union the requested keys with the parts and aggregate them together, so the text is shuffled only once.
    parts = parts.select(
        *[F.col(name).try_cast(markets.schema[name].dataType) for name in by],
        "part",
        "text",
    )
    document_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("part", "text")))["text"], ""
    )
    documents = (
        requested.rows.unionByName(parts, allowMissingColumns=True)
        .repartition(*by)
        .groupBy(*by)
        .agg(
            F.when(F.count("part") > 0, document_text).alias("document"),
            F.bool_or(F.isnull("part")).alias("_wanted"),
        )
        .filter("_wanted")
    )
    return documents.withColumn(
        "_summary", F.from_json("document", _SUMMARY_SCHEMA)
    ).select(
        *by,
        F.isnotnull("document").alias("found"),
        "document",
        "_summary.qc.n_actors",
        F.array_size("_summary.qc.quarters").cast("long").alias("n_quarters"),
        "_summary.clusters.k",
    )


def iter_document_parts(run: Run, market: Mapping[str, object]) -> Iterator[str]:
    """Iterate over the text parts of one market's document. ``market`` maps each market key column to its value."""
    parts = run.read("documents")
    if set(market) != set(parts.columns[:-2]):
        raise ValueError(
            f"A market of these documents is named by: {', '.join(parts.columns[:-2]) or 'nothing'}"
        )
    for name, value in market.items():
        parts = parts.filter(
            F.col(name).eqNullSafe(F.lit(value).cast(parts.schema[name].dataType))
        )
    if parts.isEmpty():
        raise LookupError(f"{run.folder} has no document for {dict(market)}")
    return (row.text for row in parts.orderBy("part").toLocalIterator())


def write_document_file(run: Run, market: Mapping[str, object], file: str) -> None:
    """Stream `iter_document_parts` to a new UTF-8 JSON ``file``, via a temporary file that is renamed once complete."""
    fs, target_path = resolve_hadoop_path(run.spark, file)
    if fs.exists(target_path):
        raise FileExistsError(f"{file} already exists")
    parts = iter_document_parts(run, market)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.open")
    stream = fs.create(temp_path, False)
    try:
        for text in chain(parts, "\n"):
            stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"Could not rename the finished document to {file}")


def export_document(
    spark: SparkSession, out_dir: str, market: Mapping[str, object], file: str
) -> None:
    """Export one market's document, of any size, from the latest run under ``out_dir`` to a JSON file."""
    write_document_file(current_run(spark, out_dir), market, file)
