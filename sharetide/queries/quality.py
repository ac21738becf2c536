"""Data quality and reshaping queries for the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharetide.operators import quality, reshape
from sharetide.plans import cleaning
from sharetide.queries.inputs import quarantine_folder
from sharetide.runtime import scratch_folder
from sharetide.sources.tables import read_panel

PIVOT_QUARTERS = tuple(
    f"{year}Q{quarter}" for year in (2020, 2021, 2022) for quarter in (1, 2, 3, 4)
)

COVERAGE_CTE = """
calendars AS (
    SELECT market_id, list(DISTINCT quarter ORDER BY quarter) AS quarters, count(DISTINCT quarter) AS market_quarters
    FROM subscriber_panel GROUP BY market_id
), coverage AS (
    SELECT * FROM (
        SELECT market_id, actor, count(*) AS n_rows, count(DISTINCT quarter) AS n_quarters,
               count(*) - count(subscribers) AS null_values, min(quarter) AS first_quarter, max(quarter) AS last_quarter
        FROM subscriber_panel GROUP BY market_id, actor
    ) JOIN calendars USING (market_id)
)"""


def qc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, actor, duplicate, null, quarter and coverage counts per market."""
    return quality.qc_report(read_panel(spark, data_dir))


QC_REPORT_SQL = f"""WITH {COVERAGE_CTE}
SELECT market_id, sum(n_rows)::BIGINT AS n_rows, count(*) AS n_actors, sum(n_rows - n_quarters)::BIGINT AS duplicates,
       sum(null_values)::BIGINT AS null_values, max(market_quarters) AS n_quarters,
       max(array_to_string(quarters, ',')) AS quarters, count(*) FILTER (n_rows = market_quarters) AS full_actors,
       count(*) FILTER (n_rows < market_quarters) AS partial_actors,
       count(*) FILTER (n_rows > market_quarters) AS over_actors
FROM coverage GROUP BY market_id"""


def actor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each actor as fully, partially or over-observed."""
    return quality.actor_coverage(read_panel(spark, data_dir))


ACTOR_COVERAGE_SQL = f"""WITH {COVERAGE_CTE}
SELECT market_id, actor, n_rows, n_quarters, market_quarters,
       ['partial', 'full', 'over'][sign(n_rows - market_quarters) + 2] AS coverage,
       n_rows >= market_quarters AND n_quarters < market_quarters AS hidden_gap
FROM coverage"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (market_id, actor, quarter) keys."""
    return quality.duplicate_keys(read_panel(spark, data_dir))


DUPLICATE_KEYS_SQL = """
SELECT market_id, actor, quarter, count(*) AS copies, copies - 1 AS surplus, min(subscribers) AS min_subscribers,
       max(subscribers) AS max_subscribers, count(DISTINCT [subscribers]) > 1 AS conflicting
FROM subscriber_panel GROUP BY market_id, actor, quarter HAVING copies > 1"""


def market_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each market's quarters in order, including gaps with no rows."""
    return quality.market_periods(read_panel(spark, data_dir))


MARKET_PERIODS_SQL = """
WITH present AS (
    SELECT market_id, 4 * quarter[:4]::INT + quarter[6]::INT - 1 AS place, count(*) AS n_rows,
           row_number() OVER (PARTITION BY market_id ORDER BY quarter) AS period_index
    FROM subscriber_panel GROUP BY market_id, quarter
)
SELECT market_id, printf('%04dQ%d', place // 4, place % 4 + 1) AS quarter, coalesce(n_rows, 0) AS n_rows, period_index
FROM (SELECT market_id, unnest(generate_series(min(place), max(place))) AS place FROM present GROUP BY market_id)
LEFT JOIN present USING (market_id, place)"""


def analysis_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each market meets the preconditions of the strict analyses, and which checks fail."""
    return quality.analysis_readiness(read_panel(spark, data_dir))


ANALYSIS_READINESS_SQL = f"""WITH {COVERAGE_CTE}, findings AS (
    SELECT market_id,
           concat_ws(',', if('2021Q1' IN quarters, NULL, '2021Q1'), if('2021Q4' IN quarters, NULL, '2021Q4'),
                     if('2022Q4' IN quarters, NULL, '2022Q4')) AS missing_anchors,
           (SELECT count(*) FROM ({DUPLICATE_KEYS_SQL}) repeated
            WHERE repeated.market_id = coverage.market_id AND quarter IN ('2021Q4', '2022Q4')) AS ledger_duplicates,
           count(*) FILTER (n_rows = market_quarters) AS full_actors,
           count(*) FILTER (n_rows = market_quarters AND n_quarters < n_rows) AS feature_duplicates
    FROM coverage GROUP BY market_id, quarters
)
SELECT *, missing_anchors = '' AND ledger_duplicates = 0 AND feature_duplicates = 0 AND full_actors >= 3 AS ready
FROM findings"""


def balanced_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the panel to fully observed actors."""
    return reshape.balanced_panel(read_panel(spark, data_dir))


BALANCED_PANEL_SQL = """
SELECT market_id, actor, quarter, subscribers FROM subscriber_panel
QUALIFY count(*) OVER (PARTITION BY market_id, actor) = count(DISTINCT quarter) OVER (PARTITION BY market_id)"""


def panel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the panel to one row per market and actor, with a column for each quarter from 2020Q1 to 2022Q4."""
    quarantine_dir = quarantine_folder(spark, "panel_pivot")
    return reshape.panel_pivot(
        read_panel(spark, data_dir), PIVOT_QUARTERS, quarantine_dir=quarantine_dir
    )


PANEL_PIVOT_SQL = f"""
SELECT market_id, actor,
       {", ".join(f"max(subscribers) FILTER (quarter = '{q}') AS subs_{q.lower()}" for q in PIVOT_QUARTERS)}
FROM subscriber_panel WHERE quarter IN {PIVOT_QUARTERS}
GROUP BY market_id, actor HAVING count(*) = count(DISTINCT quarter)"""


def partial_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actors that launched, exited or have missing quarters."""
    return quality.partial_actors(read_panel(spark, data_dir))


PARTIAL_ACTORS_SQL = f"""WITH {COVERAGE_CTE}
SELECT market_id, actor, first_quarter, last_quarter, n_quarters, first_quarter > min(quarter) AS launched,
       last_quarter < max(quarter) AS exited,
       count(*) FILTER (quarter BETWEEN first_quarter AND last_quarter) - n_quarters AS inner_gaps
FROM (SELECT *, unnest(quarters) AS quarter FROM coverage WHERE n_quarters < market_quarters)
GROUP BY market_id, actor, first_quarter, last_quarter, n_quarters"""


def actor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants that split a single actor's time series."""
    return quality.actor_name_variants(read_panel(spark, data_dir))


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge actor name variants, write the cleaned panel and return the validation result for each key."""
    output_dir = scratch_folder(spark, "clean-panel")
    quarantine_dir = quarantine_folder(spark, "clean_panel")
    return cleaning.clean_panel(read_panel(spark, data_dir), output_dir, quarantine_dir)
