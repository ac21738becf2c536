"""Trend queries: subscriber totals, growth and momentum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharetide.operators import trend
from sharetide.queries.inputs import quarantine_folder
from sharetide.sources.tables import read_panel

PRIOR_YEAR_QUARTER_EXPR = (
    "printf('%04d%s', later.quarter[:4]::INT - 1, later.quarter[5:])"
)


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total subscribers, active actors and growth per market and quarter."""
    return trend.market_summary(read_panel(spark, data_dir))


MARKET_SUMMARY_SQL = """
SELECT *, total_subscribers / nullif(lag(total_subscribers, 1) OVER w, 0) - 1 AS qoq_growth,
       total_subscribers / nullif(lag(total_subscribers, 4) OVER w, 0) - 1 AS yoy_growth
FROM (SELECT market_id, quarter, sum(subscribers)::BIGINT AS total_subscribers, count(*) AS active_actors
      FROM subscriber_panel GROUP BY market_id, quarter)
WINDOW w AS (PARTITION BY market_id ORDER BY quarter)"""


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market summary with the change in quarter-over-quarter growth."""
    return trend.momentum(market_summary(spark, data_dir))


MOMENTUM_SQL = f"""
SELECT *, qoq_growth - lag(qoq_growth) OVER (PARTITION BY market_id ORDER BY quarter) AS qoq_acceleration
FROM ({MARKET_SUMMARY_SQL})"""


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's overview chart data, flagging the steepest deceleration for the callout."""
    return trend.market_overview(market_summary(spark, data_dir))


MARKET_OVERVIEW_SQL = f"""
SELECT *, yoy_change IS NOT NULL
          AND row_number() OVER (PARTITION BY market_id ORDER BY yoy_change NULLS LAST, quarter) = 1 AS is_steepest
FROM (SELECT market_id, quarter, total_subscribers, yoy_growth,
             yoy_growth - lag(yoy_growth) OVER (PARTITION BY market_id ORDER BY quarter) AS yoy_change
      FROM ({MARKET_SUMMARY_SQL}))"""


def steepest_deceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter with the largest drop in year-over-year growth for each market."""
    return trend.steepest_deceleration(market_summary(spark, data_dir))


STEEPEST_DECELERATION_SQL = f"""
SELECT market_id, quarter, yoy_growth, yoy_change FROM ({MARKET_OVERVIEW_SQL}) WHERE is_steepest"""


def slowdown_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each market's streaks of consecutive quarters with declining year-over-year growth."""
    return trend.slowdown_streaks(market_summary(spark, data_dir))


SLOWDOWN_STREAKS_SQL = f"""
WITH slowing AS (
    SELECT *, lag(yoy_growth) OVER w AS earlier, row_number() OVER w AS place FROM ({MARKET_SUMMARY_SQL})
    WINDOW w AS (PARTITION BY market_id ORDER BY quarter) QUALIFY yoy_growth - earlier < -1e-9
)
SELECT market_id, min(quarter) AS first_quarter, max(quarter) AS last_quarter, count(*) AS n_quarters,
       arg_min(earlier, quarter) AS yoy_before, arg_max(yoy_growth, quarter) AS yoy_after
FROM (SELECT *, place - row_number() OVER (PARTITION BY market_id ORDER BY quarter) AS streak FROM slowing)
GROUP BY market_id, streak"""

USABLE_VALUES_CTE = """
usable AS (
    SELECT market_id, actor, quarter, max(subscribers) AS subscribers, 4 * quarter[:4]::INT + quarter[6]::INT AS place
    FROM subscriber_panel GROUP BY market_id, actor, quarter HAVING count(*) = 1 AND count(subscribers) = 1
)"""


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's year-over-year growth with that of the cohort of actors present in both years."""
    return trend.like_for_like_growth(read_panel(spark, data_dir))


LIKE_FOR_LIKE_GROWTH_SQL = f"""WITH {USABLE_VALUES_CTE}, totals AS ({MARKET_SUMMARY_SQL}), cohorts AS (
    SELECT market_id, later.quarter, count(*) AS actors, sum(earlier.subscribers) AS was, sum(later.subscribers) AS now
    FROM usable later JOIN usable earlier USING (market_id, actor) WHERE earlier.place = later.place - 4 GROUP BY ALL
)
SELECT later.market_id, later.quarter,
       later.total_subscribers / nullif(earlier.total_subscribers, 0) - 1 AS market_growth,
       coalesce(actors, 0) AS cohort_actors, coalesce(was, 0)::BIGINT AS cohort_before,
       coalesce(now, 0)::BIGINT AS cohort_now, now / nullif(was, 0) - 1 AS cohort_growth
FROM totals later LEFT JOIN cohorts USING (market_id, quarter)
JOIN totals earlier ON earlier.market_id = later.market_id AND earlier.quarter = {PRIOR_YEAR_QUARTER_EXPR}"""


def actor_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net adds and growth per actor and quarter."""
    quarantine_dir = quarantine_folder(spark, "actor_growth")
    return trend.actor_growth(
        read_panel(spark, data_dir), quarantine_dir=quarantine_dir
    )


ACTOR_GROWTH_SQL = f"""WITH {USABLE_VALUES_CTE}
SELECT n.market_id, n.actor, n.quarter, n.subscribers, n.subscribers - q.subscribers AS net_adds,
       n.subscribers / nullif(q.subscribers, 0) - 1 AS qoq_growth,
       n.subscribers / nullif(y.subscribers, 0) - 1 AS yoy_growth
FROM usable n
LEFT JOIN usable q ON q.market_id = n.market_id AND q.actor = n.actor AND q.place = n.place - 1
LEFT JOIN usable y ON y.market_id = n.market_id AND y.actor = n.actor AND y.place = n.place - 4"""


def unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely unit errors: values that differ from their series median by a factor of 100 or more."""
    return trend.unit_errors(read_panel(spark, data_dir))


UNIT_ERRORS_SQL = f"""WITH {USABLE_VALUES_CTE}, compared AS (
    SELECT *, median(subscribers) OVER s AS typical, count(*) OVER s AS n_figures,
           lag(subscribers) OVER (s ORDER BY quarter) AS earlier
    FROM usable WHERE subscribers > 0 WINDOW s AS (PARTITION BY market_id, actor)
), runs AS (
    SELECT *, count(*) FILTER (subscribers >= 100.0 * earlier OR earlier >= 100.0 * subscribers)
                  OVER (PARTITION BY market_id, actor ORDER BY quarter) AS run
    FROM compared WHERE n_figures >= 3
)
SELECT market_id, actor, quarter, subscribers, typical, round(log10(subscribers / typical))::INT AS power_of_ten
FROM runs
QUALIFY (subscribers >= 100 * typical OR typical >= 100.0 * subscribers)
    AND (count(*) OVER (PARTITION BY market_id, actor, run) = 1
         OR run BETWEEN 1 AND max(run) OVER (PARTITION BY market_id, actor) - 1)"""


def entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actors that launch, return, pause or exit per market and quarter."""
    return trend.entries_exits(read_panel(spark, data_dir))


ENTRIES_EXITS_SQL = """
WITH pairs AS (
    SELECT market_id, quarter, lag(quarter) OVER (PARTITION BY market_id ORDER BY quarter) AS previous
    FROM (SELECT DISTINCT market_id, quarter FROM subscriber_panel) QUALIFY previous IS NOT NULL
), presence AS (
    SELECT *, list_contains(seen, quarter) AS is_here, list_contains(seen, previous) AS was_here
    FROM pairs JOIN (SELECT market_id, list(quarter) AS seen FROM subscriber_panel GROUP BY market_id, actor)
    USING (market_id)
)
SELECT market_id, quarter, count(*) FILTER (is_here) AS n_actors,
       count(*) FILTER (list_min(seen) = quarter) AS launched,
       count(*) FILTER (is_here AND NOT was_here AND list_min(seen) < quarter) AS returned,
       count(*) FILTER (was_here AND NOT is_here AND list_max(seen) > quarter) AS paused,
       count(*) FILTER (list_max(seen) = previous) AS exited
FROM presence GROUP BY market_id, quarter"""
