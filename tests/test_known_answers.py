"""Tests against hand-computed results, mostly on a small synthetic panel with ties, gaps, duplicates, nulls and zeros."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from sharetide.operators import (
    cohort,
    features,
    geography,
    ledgers,
    quality,
    segments,
    structure,
    trend,
)
from sharetide.operators.reshape import balanced_panel
from sharetide.operators.revisions import restatement_history
from sharetide.sources.export import quarter_end_panel
from tests.compare import assert_same_rows
from tests.panels import QUARTERS, make_features_df, make_df, make_panel

BASE, START, END = ANCHORS = ["2021Q1", "2021Q4", "2022Q4"]


@pytest.fixture(scope="module")
def panel(spark):
    """Market 1 has totals of 100, 200 and 400. In market 2, A has a duplicate key that masks a gap, and B has a null."""
    market_1 = {
        "A": [10, 50, 99],
        "b": [25, 50, 99],
        "Others": [65, 65, 9],
        "Gone": [0, 35],
        "New": [None, None, 193],
    }
    market_2 = [
        ("A", START, 5),
        ("A", END, 3),
        ("A", END, 5),
        ("B", BASE, None),
        ("B", START, 0),
        ("B", END, 2),
    ]
    market_2_df = make_df(
        spark,
        [(2, *row) for row in [*market_2, ("C", BASE, 0), ("C", END, 10)]],
        "subscriber_panel",
    )
    return make_panel(spark, market_1, ANCHORS).union(market_2_df)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [
        (1, "A", 1),
        (1, "A", 1),
        (1, "Others", 0),
        (1, "b", None),
        (1, "Absent", 1),
        (2, "B", 0),
    ]
    return make_df(spark, rows, "segment_labels")


def test_quarter_end_panel_uses_latest_valid_row(spark):
    march = datetime(2021, 3, 31)
    february = datetime(2021, 2, 28)
    rows = [
        (february, 90.0),
        (march, -7.9),
        (march, -2.9),
        (datetime(2021, 3, 31, 23), math.nan),
        (None, 1.0),
    ]
    export = make_df(spark, [("A", "FR", "subs", *row) for row in rows], "export_rows")
    assert_same_rows(
        quarter_end_panel(export), [("FR", "subs", "A", BASE, march, -2, 3)]
    )


def test_data_quality_checks(spark, panel):
    nulls_df = make_df(
        spark,
        [(3, name, BASE, n) for name, n in zip("XXYY", [None, None, None, 4])],
        "subscriber_panel",
    )
    duplicates = [
        (3, "X", BASE, 2, 1, None, None, False),
        (3, "Y", BASE, 2, 1, 4, 4, True),
    ]
    assert_same_rows(
        quality.duplicate_keys(panel.union(nulls_df)),
        [(2, "A", END, 2, 1, 3, 5, True), *duplicates],
    )
    readiness = [
        (1, "", 0, 3, 0, True),
        (2, "", 1, 2, 1, False),
        (3, f"{START},{END}", 0, 0, 0, False),
    ]
    assert_same_rows(quality.analysis_readiness(panel.union(nulls_df)), readiness)
    periods = zip(
        [2] * 8,
        QUARTERS,
        [2, 0, 0, 2, 0, 0, 0, 4],
        [1, None, None, 2, None, None, None, 3],
        strict=True,
    )
    assert_same_rows(quality.market_periods(panel.filter("market_id = 2")), periods)


def test_identifies_fully_and_partially_observed_actors(panel):
    assert_same_rows(
        balanced_panel(panel), panel.filter("actor NOT IN ('Gone', 'New', 'C')")
    )
    partial = [
        (1, "Gone", BASE, START, 2, False, True, 0),
        (1, "New", END, END, 1, True, False, 0),
        (2, "A", START, END, 2, True, False, 0),
        (2, "C", BASE, END, 2, False, False, 1),
    ]
    assert_same_rows(quality.partial_actors(panel), partial)
    turnover = [
        (1, START, 4, 0, 0, 0, 0),
        (1, END, 4, 1, 0, 0, 1),
        (2, START, 2, 1, 0, 1, 0),
        (2, END, 3, 0, 1, 0, 0),
    ]
    assert_same_rows(trend.entries_exits(panel), turnover)


def test_detects_growth_slowdowns(spark):
    quarters = [*QUARTERS, "2023Q1"]
    summary_df = trend.market_summary(
        make_panel(
            spark, {"A": [100, 100, 100, 100, 200, 175, 125, 125, 200]}, quarters
        )
    )
    streaks = [
        (1, "2022Q2", "2022Q3", 2, 1.0, 0.25),
        (1, "2023Q1", "2023Q1", 1, 0.25, 0.0),
    ]
    assert_same_rows(trend.slowdown_streaks(summary_df), streaks)
    changes = [
        *[(None, False)] * 5,
        (-0.25, False),
        (-0.5, True),
        (0.0, False),
        (-0.25, False),
    ]
    assert (
        trend.market_overview(summary_df)
        .orderBy("quarter")
        .select("yoy_change", "is_steepest")
        .collect()
        == changes
    )


def test_growth_uses_calendar_quarter_offsets(spark, panel):
    like_for_like = [(1, END, 1.0, 3, 165, 207, 42 / 165), (2, END, 3.0, 1, 0, 2, None)]
    assert_same_rows(trend.like_for_like_growth(panel), like_for_like)
    series_df = make_panel(spark, {"A": [10, 0, 5, None, 30, 15, 7]}).union(
        make_panel(spark, {"A": [7]}, ["2022Q3"])
    )
    expected = [
        ("2021Q1", 10, None, None, None),
        ("2021Q2", 0, -10, -1.0, None),
        ("2021Q3", 5, 5, None, None),
        ("2022Q1", 30, None, None, 2.0),
        ("2022Q2", 15, -15, -0.5, None),
    ]
    assert_same_rows(trend.actor_growth(series_df).drop("market_id", "actor"), expected)


def test_shares_and_ranks(panel):
    market_2_df = panel.filter(f"market_id = 2 AND quarter != '{START}'")
    shares = [
        ("B", None),
        ("C", None),
        ("A", 0.15),
        ("A", 0.25),
        ("B", 0.1),
        ("C", 0.5),
    ]
    assert_same_rows(
        structure.market_share(market_2_df).select("actor", "share"), shares
    )
    ranks_df = structure.period_rank(panel).filter(
        f"quarter = if(market_id = 1, '{START}', '{BASE}')"
    )
    expected = [(1, "Others"), (2, "A"), (3, "b"), (4, "Gone"), (1, "C"), (2, "B")]
    assert_same_rows(ranks_df.select("size_rank", "actor"), expected)
    leaders = [
        (2, BASE, 1, "C", 0, None, None),
        (2, END, 1, "C", 10, 0.5, 0.5),
        (2, END, 2, "A", 5, 0.25, 0.75),
    ]
    assert_same_rows(structure.market_leaders(market_2_df, top=2), leaders)


def test_concentration_trend_and_hhi_contributions(panel):
    trends = [
        (1, 3, 4950.0, 3558.25, 1.0, 1.0, 1, 1, False, 3),
        (2, 3, 0.0, 3450.0, 0.0, 1.0, 1, 1, False, 2),
    ]
    assert_same_rows(
        structure.concentration_trend(structure.concentration(panel)), trends
    )
    contributions = [
        *[(1, actor, 625.0, 612.5625, -12.4375) for actor in "Ab"],
        (1, "Others", 1056.25, 5.0625, -1051.1875),
        (1, "Gone", 306.25, 0.0, -306.25),
        (1, "New", 0.0, 2328.0625, 2328.0625),
        (2, "A", 10_000.0, 850.0, -9150.0),
        (2, "B", 0.0, 100.0, 100.0),
        (2, "C", 0.0, 2500.0, 2500.0),
    ]
    assert_same_rows(structure.hhi_contributions(panel), contributions)


def test_geographic_aggregations(spark, panel):
    markets_df = make_df(
        spark, [(1, "Paris", "FR", "Europe"), (2, "Lyon", "FR", "Europe")], "markets"
    )
    rollup = [
        ("country", "Europe", "FR", END, 400, 1, 4, 1.0),
        ("region", "Europe", None, END, 400, 1, 4, 1.0),
        *[(level, None, None, END, 20, 1, 3, 3.0) for level in ("country", "region")],
        ("world", None, None, END, 420, 2, 6, 215 / 205),
    ]
    end_filter = f"quarter = '{END}'"
    assert_same_rows(
        geography.region_rollup(panel, markets_df.filter("market_id = 1")).filter(
            end_filter
        ),
        rollup,
    )
    hhi = 10_000 * (193**2 + 107**2 + 99**2 + 10**2 + 9**2 + 2**2) / 420**2
    concentration_df = geography.country_concentration(panel, markets_df).filter(
        end_filter
    )
    assert_same_rows(concentration_df, [("FR", END, 6, 420, hhi, 409 / 420, 1.0)])
    footprint = [
        ("A", BASE, 1, 0, 10, 0.1),
        ("A", START, 2, 1, 55, 55 / 205),
        ("A", END, 2, 0, 107, 107 / 420),
    ]
    footprint += [("C", BASE, 1, 1, 0, 0.0), ("C", END, 1, 1, 10, 10 / 420)]
    assert_same_rows(
        geography.actor_footprint(panel).filter("actor IN ('A', 'C')"), footprint
    )


def test_ledgers(panel):
    steps = [
        (1, 1, "A", 49, False, 0, 49),
        (1, 2, "Others", -56, False, 49, -7),
        (1, 3, "Others", 49, True, -7, 42),
        (2, 1, "B", 2, False, 0, 2),
        (2, 2, "Others", 0, True, 2, 2),
    ]
    assert_same_rows(ledgers.waterfall_steps(panel, top=1), steps)
    first_window = [
        (1, START, 1, BASE, "A", 40, False),
        (1, START, 2, BASE, "Others", 60, True),
    ]
    rolling = [
        *first_window,
        (2, START, 1, BASE, "Others", 0, True),
        *[(s[0], END, s[1], START, *s[2:5]) for s in steps],
    ]
    assert_same_rows(ledgers.rolling_net_adds(panel, top=1), rolling)
    tiles = [
        *[(1, actor, 99 / 207, 99 / 207 - 50 / 165, 0.5) for actor in "Ab"],
        (2, "B", 1.0, None, 1.0),
    ]
    assert_same_rows(ledgers.share_tiles(panel, top=2), tiles)
    assert_same_rows(
        ledgers.tiles_from_ledger(ledgers.share_shift(panel, top=2), ["market_id"]),
        tiles,
    )


def test_gainers_and_decliners(panel):
    cohort_df = cohort.cohort(panel)
    assert_same_rows(
        cohort.gainers_decliners(cohort_df),
        [(1, 2, 1, 0, 98, -56, 42), (2, 1, 0, 0, 2, 0, 2)],
    )
    assert_same_rows(
        cohort.top_gainers(cohort_df),
        [(1, "A", 49, 1), (2, "b", 49, 1), (3, "B", 2, 1)],
    )
    movers = [(1, "largest_gain", "A", 49), (1, "largest_loss", "Others", -56)]
    movers += [(2, "largest_gain", "B", 2), (2, "largest_loss", "B", 2)]
    assert_same_rows(
        ledgers.extreme_movers(ledgers.select_ledger_movers(cohort_df)), movers
    )


def test_predefined_segments(panel, labels):
    labeled_df = segments.with_segments(features.actor_features(panel), labels)
    expected = [
        (1, "A", 1, "Segment 1", 2.0, -1.02),
        (1, "Others", 0, "Segment 0", 1.0, -56 / 65),
    ]
    assert_same_rows(segments.segment_points(labeled_df), expected)
    members = [
        (1, 0, 1, "Others", 1),
        (1, 1, 1, "A", 2),
        (1, 1, 2, "Absent", 2),
        (2, 0, 1, "B", 1),
    ]
    assert_same_rows(segments.segment_members(labels), members)
    net_adds = [
        *[
            (1, segment, 1, 50, 99, 49, 0.98, 99 / 207 - 50 / 165)
            for segment in (1, None)
        ],
        (1, 0, 1, 65, 9, -56, -56 / 65, 9 / 207 - 65 / 165),
        (2, 0, 1, 0, 2, 2, None, None),
    ]
    assert_same_rows(segments.segment_net_adds(cohort.cohort(panel), labels), net_adds)


def test_leader_regimes(spark, panel, labels):
    market_3_df = make_panel(
        spark, {"Even": [1, 2, 4], "Faster": [4, 4, 5]}, ANCHORS, market=3
    )
    expected = [
        (1, 1, "A", 49, "slowing", 1),
        (1, 2, "b", 49, "slowing", None),
        (1, 3, "Others", -56, "shrinking", 0),
    ]
    expected += [
        (3, 1, "Faster", 1, "accelerating", None),
        (3, 2, "Even", 2, "steady", None),
    ]
    assert_same_rows(
        segments.leader_regimes(panel.union(market_3_df), labels), expected
    )


def test_centroid_distance_tie_resolves_to_lowest_segment_id(spark):
    features_df = make_features_df(
        spark, [[size, 0, 0, 0] for size in (-3, -1, 0, 1, 3)]
    )
    labels_df = make_df(
        spark, [(1, "actor 000000", 8), (1, "actor 000004", 5)], "segment_labels"
    )
    expected = [
        (1, "actor 000001", 8, 1.0),
        (1, "actor 000002", 5, 1.5),
        (1, "actor 000003", 5, 1.0),
    ]
    assert_same_rows(segments.assign_segments(features_df, labels_df), expected)


def test_restatement_history_reports_point_in_time_totals(spark, panel):
    january, february, march = (datetime(2023, month, 1) for month in (1, 2, 3))
    updates = [
        *[(1, 2, "A", END, 11, False, february, february)] * 2,
        (2, 2, "A", END, 99, False, january, march),
        (3, 2, "C", END, 99, True, march, march),
    ]
    history_df = restatement_history(panel, make_df(spark, updates, "panel_updates"))
    assert_same_rows(
        history_df, [(2, END, "2023-02", 23, 3, 1), (2, END, "2023-03", 13, -10, 2)]
    )
