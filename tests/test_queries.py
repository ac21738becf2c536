"""Tests for the built-in queries against their reference SQL and on empty tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

from sharetide import queries
from tests.compare import assert_matches_sql
from tests.panels import settings

MODULES = [
    importlib.import_module(f"{queries.__name__}.{module.name}")
    for module in pkgutil.iter_modules(queries.__path__)
    if module.name != "inputs"
]
QUERIES = {
    name: (function, getattr(module, f"{name.upper()}_SQL", None))
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
WITH_SQL = [name for name, (_, sql) in QUERIES.items() if sql]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql(spark, small_dir, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, small_dir), sql, small_dir)


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_cases_when_groups_are_split(spark, awkward_dir, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


@pytest.mark.parametrize(
    "name",
    ["load_panel", "quarter_end_panel", "restatement_history", "validate_export"],
)
@pytest.mark.parametrize(
    ("zone", "ansi"), [("Pacific/Kiritimati", "true"), ("America/Los_Angeles", "false")]
)
def test_results_are_independent_of_time_zone_and_ansi_mode(
    spark, awkward_dir, name, zone, ansi
):
    query, sql = QUERIES[name]
    with settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    query, _ = QUERIES[name]
    assert query(spark, empty_dir).collect() == []
