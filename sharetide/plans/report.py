"""End-to-end analysis pipeline, from raw data to published results for every market.

Jobs that ingest raw input take two directories. ``work_dir`` holds everything containing raw data: the panel, rejected
input and duplicate keys. ``publish_dir`` holds only derived results: tables, data for five charts under ``charts``,
a JSON document per market and a ``summary``. A rerun replaces the previous run in both.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass, fields
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetide.conventions import (
    DEFAULT_ANCHORS,
    EXPORT_MARKET_KEYS,
    SINGLE_MARKET_KEY,
    DEFAULT_TOP_N,
    WORKBOOK_MARKET_KEYS,
    Anchors,
    Keys,
)
from sharetide.operators import clustering, features, ledgers, quality, segments, trend
from sharetide.operators.cohort import comparison_from_series
from sharetide.operators.documents import (
    MarketResults,
    document_entries,
    document_values,
)
from sharetide.operators.groups import join_lookup
from sharetide.operators.kmeans import SEARCH, Search
from sharetide.operators.series import actor_series
from sharetide.operators.structure import market_metrics
from sharetide.operators.surrogate import explain_segments
from sharetide.plans.documents import write_document_file, write_documents
from sharetide.runtime import checkpoint, run_concurrently
from sharetide.sources import workbooks
from sharetide.sources.export import invalid_rows, tidy_panel, validation_from_parts
from sharetide.sources.store import Run, publishing

Tables = dict[str, DataFrame]

_CONCENTRATION_COLUMNS = ("hhi", "cr4", "cr8")


@dataclass(frozen=True)
class Analysis:
    """Report configuration: anchor quarters, top-N size and clustering search parameters."""

    anchors: Anchors = DEFAULT_ANCHORS
    top: int = DEFAULT_TOP_N
    search: Search = SEARCH


DEFAULT_ANALYSIS = Analysis()


class _PublishedResults(NamedTuple):
    """Headline metrics and document entries for each market."""

    headlines: DataFrame
    entries: DataFrame


def build_report(
    export: DataFrame,
    work_dir: str,
    publish_dir: str,
    *,
    analysis: Analysis = DEFAULT_ANALYSIS,
) -> DataFrame:
    """Analyze every market in a bulk export and return headline metrics per market.

    Data quality issues don't fail the run. Invalid rows are quarantined, and actors with duplicate keys are excluded
    from the ledgers and segments.
    """
    spark = export.sparkSession
    by = EXPORT_MARKET_KEYS
    with publishing(spark, publish_dir) as publish_run, publishing(
        spark, work_dir
    ) as work_run:
        panel, quarantined = work_run.write_all(
            {"panel": tidy_panel(export), "quarantine": invalid_rows(export)}
        ).values()
        series = checkpoint(actor_series(panel, by=by, anchors=analysis.anchors))
        results, *_ = run_concurrently(
            spark,
            lambda: _publish(panel, series, publish_run, by, analysis),
            lambda: work_run.write(
                "validation", validation_from_parts(quarantined, series)
            ),
            lambda: work_run.write(
                "repeated_keys", quality.duplicates_from_series(panel, series, by)
            ),
        )
        return publish_run.write("summary", results.headlines)


def analyze_workbooks(
    deliveries: DataFrame,
    work_dir: str,
    publish_dir: str,
    *,
    analysis: Analysis = DEFAULT_ANALYSIS,
) -> DataFrame:
    """Analyze each workbook as one market, and return one row per workbook with its ``status``.

    A workbook is either analyzed in full or rejected, without affecting the others. In addition to the statuses from
    `validate_workbooks`, the status may be ``duplicate_keys``, ``missing_quarter`` or ``too_few_actors``.
    """
    spark = deliveries.sparkSession
    by = WORKBOOK_MARKET_KEYS
    sheets = checkpoint(workbooks.extract_sheets(deliveries))
    with publishing(spark, publish_dir) as publish_run, publishing(
        spark, work_dir
    ) as work_run:
        validation_results = work_run.write(
            "validation", workbooks.validate_workbooks(sheets)
        )
        panel = work_run.write(
            "panel",
            workbooks.workbook_panels(
                sheets, workbooks.rejected_workbooks(validation_results)
            ),
        )
        series = checkpoint(actor_series(panel, by=by, anchors=analysis.anchors))
        rejected, _ = run_concurrently(
            spark,
            lambda: publish_run.write(
                "refused",
                workbooks.rejected_workbooks(
                    _resolve_workbook_statuses(validation_results, series, analysis)
                ),
            ),
            lambda: work_run.write(
                "repeated_keys", quality.duplicates_from_series(panel, series, by)
            ),
        )
        panel, series = (
            join_lookup(df, rejected.select(*by), by, "anti") for df in (panel, series)
        )
        headlines = _publish(
            panel, checkpoint(series), publish_run, by, analysis
        ).headlines

        metric_cols = [
            "n_actors",
            "n_quarters",
            "total_subscribers",
            "hhi",
            "cohort_net_adds",
            "n_features",
        ]
        metadata_cols = [*by, "file_name", "status"]
        analyzed = validation_results.select(metadata_cols).join(
            headlines.select(*by, *metric_cols, "k", "silhouette"), list(by)
        )
        return publish_run.write(
            "summary",
            analyzed.unionByName(
                rejected.select(metadata_cols), allowMissingColumns=True
            ),
        )


def analyze_panel(
    panel: DataFrame, publish_dir: str, *, analysis: Analysis = DEFAULT_ANALYSIS
) -> DataFrame:
    """Analyze a panel with only ``actor``, ``quarter`` and ``subscribers`` columns as a single market.

    Tables are published without a market column, and the document is also written to ``metrics.json``. Returns every
    document value with its path. An empty panel produces empty tables and no document.
    """
    by = [SINGLE_MARKET_KEY]
    constants = {SINGLE_MARKET_KEY: F.lit(0)}
    keyed_panel = checkpoint(
        panel.select("actor", "quarter", "subscribers")
    ).withColumns(constants)
    with publishing(panel.sparkSession, publish_dir, constants) as run:
        results = _publish(
            keyed_panel,
            checkpoint(actor_series(keyed_panel, by=by, anchors=analysis.anchors)),
            run,
            by,
            analysis,
        )
        if not run.write("summary", results.headlines).isEmpty():
            write_document_file(run, {}, run.path("metrics.json"))
    return document_values(results.entries, by=[])


def _resolve_workbook_statuses(
    validation_results: DataFrame, series: DataFrame, analysis: Analysis
) -> DataFrame:
    """Replace ``ok`` with a failure status for workbooks that load but fail a precondition of the analysis."""
    by = list(WORKBOOK_MARKET_KEYS)
    anchors = analysis.anchors
    k_min = analysis.search.k_min
    clusterable = (
        features.features_from_series(series, by, anchors)
        .groupBy(*by)
        .agg(
            clustering.can_cluster(anchors.feature_columns, k_min).alias("clusterable")
        )
    )
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(
            F.col("ledger_duplicates") + F.col("feature_duplicates") > 0,
            "duplicate_keys",
        )
        .when(~F.col("missing_anchors").eqNullSafe(""), "missing_quarter")
        .when(F.col("clusterable"), "ok")
        .otherwise("too_few_actors")
    )
    readiness = quality.readiness_from_series(series, by, anchors)
    checks = validation_results.join(readiness, by, "left").join(
        clusterable, by, "left"
    )
    return checks.withColumn("status", status).select(validation_results.columns)


def _publish(
    panel: DataFrame, series: DataFrame, run: Run, by: Keys, analysis: Analysis
) -> _PublishedResults:
    """Write all results, given the panel's checkpointed `actor_series`."""
    table_groups = run_concurrently(
        run.spark,
        lambda: _write_quarterly_metrics(panel, run, by),
        lambda: _write_quality(series, run, by, analysis),
        lambda: _write_ledgers(series, run, by, analysis),
        lambda: _write_segments(series, run, by, analysis),
    )
    tables = reduce(operator.or_, table_groups)
    results = MarketResults(
        **{field.name: tables[field.name] for field in fields(MarketResults)}
    )
    columns = analysis.anchors.feature_columns

    entries, *_ = run_concurrently(
        run.spark,
        lambda: write_documents(
            document_entries(results, by=by, columns=columns), run, by
        ),
        lambda: run.write(
            "shap_importance",
            explain_segments(tables["segments"], by=by, columns=columns),
        ),
        lambda: _write_segment_summaries(tables, run, by, analysis),
    )
    return _PublishedResults(
        _build_headline_metrics(tables, by, analysis.anchors.end), entries
    )


def _write_quarterly_metrics(panel: DataFrame, run: Run, by: Keys) -> Tables:
    metrics = checkpoint(market_metrics(panel, by=by))
    return run.write_all(
        {
            "momentum": metrics.drop(*_CONCENTRATION_COLUMNS),
            "concentration": metrics.select(*by, "quarter", *_CONCENTRATION_COLUMNS),
            "charts/market": trend.market_overview(metrics, by=by),
            "charts/concentration": metrics.unpivot(
                [*by, "quarter"], list(_CONCENTRATION_COLUMNS), "line", "value"
            ),
        }
    )


def _write_quality(series: DataFrame, run: Run, by: Keys, analysis: Analysis) -> Tables:
    return run.write_all(
        {
            "qc_report": quality.qc_from_series(series, by),
            "actor_coverage": quality.coverage_from_series(series, by),
            "feature_exclusions": features.exclusions_from_series(
                series, by, analysis.anchors
            ),
        }
    )


def _write_ledgers(series: DataFrame, run: Run, by: Keys, analysis: Analysis) -> Tables:
    actors = comparison_from_series(series)
    waterfall, share_shift = run_concurrently(
        run.spark,
        lambda: run.write(
            "charts/waterfall",
            ledgers.waterfall_from_actors(actors, by, analysis.top, sized_by=series),
        ),
        lambda: run.write(
            "share_shift", ledgers.share_shift_from_actors(actors, by, analysis.top)
        ),
    )
    return {"share_shift": share_shift} | run.write_all(
        {
            "net_adds": waterfall.drop(*ledgers.LEVEL_COLUMNS),
            "extreme_movers": ledgers.extreme_movers(
                waterfall.filter(~F.col("is_residual")), by=by
            ),
            "charts/treemap": ledgers.tiles_from_ledger(share_shift, by),
        }
    )


def _write_segments(
    series: DataFrame, run: Run, by: Keys, analysis: Analysis
) -> Tables:
    actor_features = features.features_from_series(series, by, analysis.anchors)
    labels = clustering.cluster_actors(
        actor_features,
        by=by,
        columns=analysis.anchors.feature_columns,
        search=analysis.search,
    )
    return run.write_all({"actor_features": actor_features, "segments": labels})


def _write_segment_summaries(
    tables: Tables, run: Run, by: Keys, analysis: Analysis
) -> None:
    labels = tables["segments"]
    run.write_all(
        {
            "segment_centers": segments.segment_centers(
                labels, by=by, columns=analysis.anchors.feature_columns
            ),
            "unclustered_markets": clustering.unclustered_markets(
                tables["qc_report"], tables["actor_features"], labels, by=by
            ),
            "charts/clusters": segments.segment_points(labels, by=by),
        }
    )


def _build_headline_metrics(tables: Tables, by: Keys, quarter: str) -> DataFrame:
    """Build one summary row per market, derived from the stored tables to stay consistent with them."""

    def top_ranked_actor(condition: Column) -> Column:
        return F.max(
            F.when(
                (F.col("position") == 1) & ~F.col("is_residual") & condition,
                F.col("actor"),
            )
        )

    is_end_quarter = F.col("quarter") == quarter
    metric_dfs = [
        tables["qc_report"].select(
            *by, "n_rows", "n_actors", "n_quarters", "duplicates"
        ),
        tables["momentum"]
        .filter(is_end_quarter)
        .select(*by, "total_subscribers", "yoy_growth"),
        tables["concentration"].filter(is_end_quarter).select(*by, "hhi", "cr4"),
        tables["net_adds"]
        .groupBy(*by)
        .agg(
            F.sum("net_adds").alias("cohort_net_adds"),
            top_ranked_actor(F.col("net_adds") > 0).alias("top_gainer"),
        ),
        tables["share_shift"]
        .groupBy(*by)
        .agg(top_ranked_actor(F.lit(True)).alias("share_leader")),
        tables["actor_features"].groupBy(*by).agg(F.count("*").alias("n_features")),
        tables["segments"]
        .groupBy(*by)
        .agg(F.max("k").alias("k"), F.max("silhouette").alias("silhouette")),
    ]
    return reduce(
        lambda left, right: left.join(right, list(by), "left"), metric_dfs
    ).fillna(0, "n_features")
