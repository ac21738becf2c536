"""Tests for panel cleaning and the quarantine tables written by the analyses."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from sharetide import (
    actor_features,
    clean_panel,
    current_run,
    net_adds,
    qc_report,
    share_shift,
)
from sharetide.operators.cohort import two_period_cohort
from sharetide.operators.ledgers import rolling_net_adds
from sharetide.operators.reshape import panel_pivot
from sharetide.operators.trend import actor_growth
from tests.compare import assert_same_rows
from tests.panels import QUARTERS, make_df

DUPLICATE_ROWS = [
    (1, "Giant A", "2022Q4", 7),
    (1, "Giant A", "2022Q4", None),
    (1, "Partial", "2022Q2", 10_000),
]
EXPECTED_DUPLICATE_KEYS = [
    (1, "Giant A", "2022Q4", 3, 1, 7, 61_000_000),
    (1, "Partial", "2022Q2", 2, 0, 10_000, 10_000),
]


def with_read_counter(panel):
    """Return the instrumented panel and an accumulator that counts the rows read from it."""
    rows_read = panel.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return panel.mapInArrow(count_rows, panel.schema), rows_read


@pytest.mark.parametrize(
    ("analysis", "n_listed"),
    [
        *[(analysis, 1) for analysis in (net_adds, share_shift, two_period_cohort)],
        *[
            (analysis, 2)
            for analysis in (actor_features, actor_growth, rolling_net_adds)
        ],
        (partial(panel_pivot, quarters=QUARTERS), 2),
    ],
)
def test_duplicate_keys_are_quarantined_with_their_values_in_one_pass(
    spark, six_actors, tmp_path, analysis, n_listed
):
    panel = six_actors.union(make_df(spark, DUPLICATE_ROWS, "subscriber_panel"))
    instrumented_panel, rows_read = with_read_counter(panel)
    assert_same_rows(
        analysis(instrumented_panel, quarantine_dir=tmp_path), analysis(panel)
    )
    assert_same_rows(
        current_run(spark, tmp_path).read("repeated_keys"),
        EXPECTED_DUPLICATE_KEYS[:n_listed],
    )
    assert rows_read.value == panel.count()


@pytest.mark.parametrize("analysis", [qc_report, actor_features])
def test_panel_is_read_once(six_actors, analysis):
    instrumented_panel, rows_read = with_read_counter(six_actors)
    assert analysis(instrumented_panel).collect()
    assert rows_read.value == six_actors.count()


@pytest.mark.parametrize("limits", [[], ["tight_limits"]], ids=["whole", "split"])
def test_cleaning_merges_name_variants_and_quarantines_conflicting_values(
    spark, request, tmp_path, limits
):
    for fixture in limits:
        request.getfixturevalue(fixture)
    valid = [
        *[(1, "Café", "2021Q1", -5)] * 60,
        (1, " CAFÉ", "2021Q1", -5),
        (2, "café", "2021Q1", 0),
    ]
    conflicting = [
        (1, "Café", "2021Q2", 5),
        (1, "café", "2021Q2", 6),
        (1, "B", "2021Q1", 1),
        (1, "B", "2021Q1", None),
    ]
    missing = [(3, "Cafe", quarter, None) for quarter in [*QUARTERS, "2021Q1"]]
    panel = make_df(spark, valid + conflicting + missing, "subscriber_panel")
    expected = [
        (1, "Café", "2021Q1", -5, "ok", 61, 1),
        (2, "café", "2021Q1", 0, "ok", 1, 0),
        (1, "Café", "2021Q2", None, "conflicting", 2, 1),
        (1, "B", "2021Q1", None, "conflicting", 2, 0),
        *[
            (3, "Cafe", quarter, None, "missing", 1 + (quarter == "2021Q1"), 0)
            for quarter in QUARTERS
        ],
    ]
    output_dirs = tmp_path / "clean", tmp_path / "quarantine"
    assert_same_rows(clean_panel(panel, *output_dirs), expected)
    quarantined = (
        current_run(spark, output_dirs[1])
        .read("rows")
        .select(*panel.columns, F.col("reason") == "missing")
    )
    assert_same_rows(
        quarantined, [(*row, row in missing) for row in conflicting + missing]
    )

    clean_panel(current_run(spark, output_dirs[0]).read("panel"), *output_dirs)
    assert_same_rows(
        current_run(spark, output_dirs[0]).read("panel"),
        [row[:4] for row in expected[:2]],
    )
    assert current_run(spark, output_dirs[1]).read("rows").isEmpty()
