"""Expected results and invariants of the quality, trend, concentration, ledger and feature operators."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from functools import partial

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from sharetide import (
    Anchors,
    DataQualityError,
    actor_features,
    concentration,
    market_summary,
    momentum,
    net_adds,
    qc_report,
    share_shift,
)
from sharetide.operators.cohort import market_bridge, two_period_cohort, volume_vs_share
from sharetide.operators.features import feature_exclusions
from sharetide.operators.quality import actor_coverage, actor_name_variants
from sharetide.operators.reshape import panel_pivot
from sharetide.operators.trend import steepest_deceleration, unit_errors
from sharetide.queries import geography
from sharetide.runtime import checkpoint
from sharetide.sources.tables import read_panel
from tests.compare import assert_same_rows, connect_duckdb
from tests.panels import QUARTERS, make_df, make_panel

COMPARED_QUARTERS = ["2021Q4", "2022Q4"]


def test_quality_report(six_actors):
    assert_same_rows(
        qc_report(six_actors), [(1, 51, 7, 0, 0, 8, ",".join(QUARTERS), 6, 1, 0)]
    )
    assert_same_rows(
        actor_coverage(six_actors)
        .where("coverage != 'full'")
        .select("actor", "n_rows"),
        [("Partial", 3)],
    )


def test_summary_and_momentum(six_actors):
    rows = momentum(market_summary(six_actors)).orderBy("quarter").collect()
    assert (
        rows[0].total_subscribers,
        rows[0].active_actors,
        rows[5].active_actors,
    ) == (108_350_000, 6, 7)
    assert [row.yoy_growth for row in rows] == approx(
        [None] * 4 + [0.143973, 0.142108, 0.136073, 0.133648], abs=1e-6
    )
    assert [row.qoq_acceleration for row in rows[:4]] == approx(
        [None, None, 0.005184, 0.000300], abs=1e-6
    )


def test_growth_rates_of_decelerating_market(spark):
    # Quarterly subscriber totals of a national streaming market, 2021Q1 to 2022Q4.
    totals = [
        372569395,
        393509818,
        412118289,
        442528032,
        458996546,
        473015950,
        489064565,
        510268406,
    ]
    summary = market_summary(make_panel(spark, {"All": totals}))
    latest = (
        momentum(summary)
        .where("quarter = '2022Q4'")
        .select("qoq_growth", "yoy_growth", "qoq_acceleration")
    )
    assert_same_rows(
        latest,
        [(0.04335591354896051, 0.15307589373230934, 0.009427639037287161)],
        tolerance=1e-15,
    )
    assert steepest_deceleration(summary).first().quarter == "2022Q4"


def test_short_series_has_no_steepest_deceleration(spark):
    assert steepest_deceleration(
        market_summary(make_panel(spark, {"A": [100, 110, 120, 130, 140]}))
    ).isEmpty()


def test_unit_errors_exclude_steep_growth_and_level_shifts(spark):
    series = {
        "Spike": [500, 510, 5_200_000, 530],
        "In thousands": [48_000, 50_000, 51],
        "Steep": [1, 20, 400, 8000, 160_000],
        "Merged": [5, 5, 5, 9000, 9000],
        "Too short": [1, 1000],
        "Twice": [500, 510, 520, 530_000, 540_000, 550, 560, 570],
    }
    errors = unit_errors(make_panel(spark, series)).drop("market_id")
    isolated_errors = [
        ("Spike", "2021Q3", 5_200_000, 520.0, 4),
        ("In thousands", "2021Q3", 51, 48_000.0, -3),
    ]
    assert_same_rows(
        errors,
        [
            *isolated_errors,
            ("Twice", "2021Q4", 530_000, 555.0, 3),
            ("Twice", "2022Q1", 540_000, 555.0, 3),
        ],
    )


@pytest.mark.parametrize(
    ("figures", "expected"),
    [
        ([50, 30, 15, 5], (3650.0, 1.0, 1.0)),
        ([50 * 10**15, 30 * 10**15, 15 * 10**15, 5 * 10**15], (3650.0, 1.0, 1.0)),
        ([7] * 10, (1000.0, 0.4, 0.8)),
        ([0, 0], (0.0, 0.0, 0.0)),
    ],
)
def test_concentration(spark, figures, expected):
    panel = make_panel(
        spark, {f"Actor {i}": [subscribers] for i, subscribers in enumerate(figures)}
    )
    assert_same_rows(concentration(panel), [(1, "2021Q1", *expected)])


def test_net_adds_ledger(six_actors):
    ledger = (
        net_adds(six_actors, top=3)
        .orderBy("position")
        .select("actor", "net_adds", "is_residual")
    )
    assert ledger.collect() == [
        ("Challenger A", 10_000_000, False),
        ("Challenger B", 6_100_000, False),
        ("Giant B", 2_000_000, False),
        ("Niche B", -4_000, False),
        ("Giant A", -2_000_000, False),
        ("Others", 2_000, True),
    ]


def test_ledger_breaks_ties_by_name_and_keeps_actor_named_others(spark):
    series = {
        "Zed": [1, 6],
        "Others": [1, 6],
        "Flat": [4, 4],
        "Leaver": [9, None],
        "Entrant": [None, 9],
    }
    ledger = net_adds(make_panel(spark, series, COMPARED_QUARTERS), top=1)
    assert_same_rows(ledger, [(1, 1, "Others", 5, False), (1, 2, "Others", 5, True)])


def test_share_shift_ledger(six_actors):
    ledger = share_shift(six_actors, top=2).drop("market_id")
    expected = [
        (1, "Giant A", 0.521739, 0.445750, -0.075989, False),
        (2, "Giant B", 0.356108, 0.328832, -0.027276, False),
        (3, "Others", 0.122153, 0.225418, 0.103265, True),
    ]
    assert_same_rows(ledger, expected, tolerance=1e-6)


def test_detects_share_changes_below_double_precision(spark):
    base = 2**60
    changes = volume_vs_share(
        make_panel(
            spark, {"A": [base, 2 * base + 1], "B": [base, 2 * base]}, COMPARED_QUARTERS
        )
    )
    assert_same_rows(
        changes.select("volume_move", "share_move", "n_actors"),
        [("up", "up", 1), ("up", "down", 1)],
    )


def test_features(six_actors):
    features = {row.actor: row[2:] for row in actor_features(six_actors).collect()}
    assert len(features) == 6
    assert features["Challenger A"] == approx(
        (7.278754, 0.8, 1.111111, 0.311111), abs=1e-6
    )


def test_features_clip_growth_before_differencing_and_exclude_zero_base(spark):
    panel = make_panel(
        spark,
        {
            "Rocket": [100, 200, 400, 1000, 800, 500, 200, 100],
            "From nothing": range(0, 80, 10),
        },
    )
    assert_same_rows(
        actor_features(panel).drop("log_size"), [(1, "Rocket", 2.0, -0.9, -2.9)]
    )
    assert_same_rows(feature_exclusions(panel), [(1, "From nothing", "zero_base")])


def test_features_support_custom_anchors_and_grouping_keys(spark):
    anchors = Anchors("2023Q1", "2023Q4", "2024Q4")
    panel = make_panel(spark, {"A": [50, 75, 99]}, anchors.quarters).withColumnRenamed(
        "market_id", "city"
    )
    features = actor_features(
        panel.withColumn("tier", F.lit("paid")), by=["city", "tier"], anchors=anchors
    )
    assert features.columns == [
        "city",
        "tier",
        "actor",
        "log_size",
        "growth_2023",
        "growth_2024",
        "deceleration",
    ]
    assert_same_rows(features, [(1, "paid", "A", 2.0, 0.5, 0.32, -0.18)])


STRICT_ANALYSES = [net_adds, share_shift, two_period_cohort, actor_features]


@pytest.mark.parametrize(
    "analysis", [*STRICT_ANALYSES, partial(panel_pivot, quarters=QUARTERS)]
)
def test_duplicate_key_excludes_actor_or_raises_in_strict_mode(six_actors, analysis):
    is_giant_a = F.col("actor") == "Giant A"
    panel_with_gap = six_actors.where(~is_giant_a | (F.col("quarter") != "2021Q2"))
    panel = panel_with_gap.unionByName(
        six_actors.where(is_giant_a & (F.col("quarter") == "2022Q4"))
    )
    assert analysis(panel).where(is_giant_a).isEmpty()
    assert not analysis(six_actors, strict=True).where(is_giant_a).isEmpty()
    with pytest.raises(DataQualityError, match="repeat.*Giant A"):
        analysis(panel, strict=True)


@pytest.mark.parametrize("analysis", STRICT_ANALYSES)
def test_missing_quarter_returns_no_rows_or_raises_in_strict_mode(six_actors, analysis):
    panel = six_actors.where("quarter != '2021Q4'")
    assert analysis(panel).isEmpty()
    with pytest.raises(DataQualityError, match="2021Q4"):
        analysis(panel, strict=True)


def test_strict_features_raise_on_duplicate_key_in_complete_series(spark, six_actors):
    panel = six_actors.union(make_panel(spark, {"Giant A": [7]}, ["2022Q4"]))
    assert actor_features(panel).count() == 5
    with pytest.raises(DataQualityError, match="repeat.*Giant A"):
        actor_features(panel, strict=True)


@hypothesis_settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 2),
            *map(st.sampled_from, ["ABCDEFGHIJKL", COMPARED_QUARTERS]),
            st.integers(1, 10**12),
        ),
        min_size=25,
        max_size=50,
    )
)
def test_ledgers_reconcile_and_concentration_stays_in_bounds(spark, rows):
    panel = make_df(spark, rows, "subscriber_panel")
    bridge = market_bridge(panel)
    assert_same_rows(
        net_adds(panel, top=1).groupBy("market_id").sum("net_adds"),
        bridge["market_id", "cohort_change"],
    )
    assert bridge.where(
        "start_total + cohort_change + entrants + leavers + unresolved != end_total"
    ).isEmpty()
    for row in (
        share_shift(panel, top=1)
        .groupBy("market_id")
        .agg(F.count("*"), F.sum("share_end"))
        .collect()
    ):
        assert row[2] == approx(1 if row[1] > 1 else 0)
    row_counts = Counter((market, quarter) for market, _, quarter, _ in rows)
    for row in concentration(panel).collect():
        assert row.cr4 <= row.cr8 <= 1
        assert (
            10_000 / row_counts[row.market_id, row.quarter] - 1e-6
            <= row.hhi
            <= 10_000 + 1e-6
        )


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_name_variants_match_python_reference(spark, request, folder):
    panel = read_panel(spark, request.getfixturevalue(folder))
    groups = defaultdict(Counter)
    for market, actor, *_ in panel.collect():
        normalized_name = re.sub(
            "[ \t\r\n]+", " ", unicodedata.normalize("NFKC", actor).lower()
        ).strip(" ")
        groups[market, normalized_name][actor] += 1
    expected = [
        (
            market,
            actor,
            n_rows,
            min((-n, name) for name, n in variant_counts.items())[1],
        )
        for (market, _), variant_counts in groups.items()
        for actor, n_rows in variant_counts.items()
        if len(variant_counts) > 1
    ]
    assert expected
    assert_same_rows(actor_name_variants(panel), expected)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approximate_actor_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = connect_duckdb(data_dir).sql(
        """SELECT country_label, coalesce(quarter, 'all'), count(*), count(DISTINCT actor)
           FROM subscriber_panel JOIN markets USING (market_id) WHERE country_label IS NOT NULL
           GROUP BY country_label, ROLLUP (quarter)"""
    )
    estimates = geography.approx_actor_counts(spark, data_dir).collect()
    for estimate, expected in zip(
        sorted(estimates), sorted(exact_counts.fetchall()), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate.n_actors == approx(expected[3], rel=0.05, abs=2)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approximate_quantiles_are_within_half_a_percentile(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    subscribers_by_quarter = (
        read_panel(spark, data_dir)
        .dropna()
        .toPandas()
        .groupby("quarter")["subscribers"]
    )
    estimates = geography.approx_size_quantiles(spark, data_dir).collect()
    assert len(estimates) == 6 * subscribers_by_quarter.ngroups
    for quarter, pct, n_values, estimate in estimates:
        values = subscribers_by_quarter.get_group(quarter)
        assert n_values == len(values)
        assert (values == estimate).any()
        assert (
            100 * (values < estimate).mean() - 0.5
            <= pct
            <= 100 * (values <= estimate).mean() + 0.5
        )
