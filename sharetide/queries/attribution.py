"""Queries that attribute subscriber and market share changes to actors between 2021Q4 and 2022Q4."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharetide.operators import cohort, ledgers
from sharetide.queries.inputs import quarantine_folder
from sharetide.sources.tables import read_panel

COHORT_CTE = """
cohort AS (
    SELECT market_id, actor,
           max(subscribers) FILTER (quarter = '2021Q4') AS start_value,
           max(subscribers) FILTER (quarter = '2022Q4') AS end_value,
           end_value - start_value AS net_adds
    FROM subscriber_panel
    GROUP BY market_id, actor
    HAVING count(*) FILTER (quarter = '2021Q4') = 1 AND count(*) FILTER (quarter = '2022Q4') = 1
       AND net_adds IS NOT NULL
), cohort_shares AS (
    SELECT *, start_value / nullif(start_total, 0) AS share_start, end_value / nullif(end_total, 0) AS share_end,
           share_end - share_start AS share_delta
    FROM (SELECT *, sum(start_value) OVER m AS start_total, sum(end_value) OVER m AS end_total,
                 row_number() OVER (PARTITION BY market_id ORDER BY end_value DESC, actor) AS size_rank
          FROM cohort WINDOW m AS (PARTITION BY market_id))
), compared_markets AS (
    SELECT market_id FROM subscriber_panel WHERE quarter IN ('2021Q4', '2022Q4')
    GROUP BY market_id HAVING count(DISTINCT quarter) = 2
)"""

LEDGER_CTE = f"""{COHORT_CTE}, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY net_adds DESC, actor) AS place FROM cohort
), ledger_entries AS (
    SELECT market_id, actor, net_adds, false AS is_residual
    FROM ranked WHERE net_adds < 0 OR (net_adds > 0 AND place <= 12)
    UNION ALL
    SELECT market_id, 'Others', coalesce(sum(net_adds) FILTER (net_adds > 0 AND place > 12), 0)::BIGINT, true
    FROM compared_markets LEFT JOIN ranked USING (market_id) GROUP BY market_id
), ledger AS (
    SELECT market_id,
           row_number() OVER (PARTITION BY market_id ORDER BY is_residual, net_adds DESC, actor) AS position,
           actor, net_adds, is_residual
    FROM ledger_entries
)"""


def net_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each market's net adds to its top gainers, all decliners and a residual row."""
    quarantine_dir = quarantine_folder(spark, "net_adds")
    return ledgers.net_adds(read_panel(spark, data_dir), quarantine_dir=quarantine_dir)


NET_ADDS_SQL = f"WITH {LEDGER_CTE} SELECT * FROM ledger"


def waterfall_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net-adds ledger with cumulative start and end levels for a waterfall chart."""
    return ledgers.waterfall_steps(read_panel(spark, data_dir))


WATERFALL_STEPS_SQL = f"""WITH {LEDGER_CTE}
SELECT *, (sum(net_adds) OVER w - net_adds)::BIGINT AS level_start, (sum(net_adds) OVER w)::BIGINT AS level_end
FROM ledger WINDOW w AS (PARTITION BY market_id ORDER BY position)"""


def extreme_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest gain and the largest loss in each market's ledger."""
    return ledgers.extreme_movers(
        ledgers.select_ledger_movers(cohort.cohort(read_panel(spark, data_dir)))
    )


EXTREME_MOVERS_SQL = f"""WITH {LEDGER_CTE}
SELECT market_id, 'largest_gain' AS mover, actor, net_adds FROM ledger WHERE NOT is_residual
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY net_adds DESC, actor) = 1
UNION ALL
SELECT market_id, 'largest_loss', actor, net_adds FROM ledger WHERE NOT is_residual
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY net_adds, actor) = 1"""


def rolling_net_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a net-adds ledger for every pair of successive quarters."""
    quarantine_dir = quarantine_folder(spark, "rolling_net_adds")
    return ledgers.rolling_net_adds(
        read_panel(spark, data_dir), quarantine_dir=quarantine_dir
    )


ROLLING_NET_ADDS_SQL = """
WITH pairs AS (
    SELECT market_id, quarter, lag(quarter) OVER (PARTITION BY market_id ORDER BY quarter) AS start_quarter
    FROM (SELECT DISTINCT market_id, quarter FROM subscriber_panel) QUALIFY start_quarter IS NOT NULL
), usable AS (
    SELECT market_id, actor, quarter, max(subscribers) AS figure FROM subscriber_panel
    GROUP BY ALL HAVING count(*) = 1 AND figure IS NOT NULL
), ranked AS (
    SELECT pairs.*, later.actor, later.figure - earlier.figure AS net_adds,
           row_number() OVER (PARTITION BY pairs.market_id, pairs.quarter ORDER BY net_adds DESC, later.actor) AS place
    FROM pairs JOIN usable later USING (market_id, quarter)
    JOIN usable earlier
      ON earlier.market_id = pairs.market_id AND earlier.quarter = start_quarter AND earlier.actor = later.actor
), entries AS (
    SELECT market_id, quarter, start_quarter, actor, net_adds, false AS is_residual
    FROM ranked WHERE net_adds < 0 OR (net_adds > 0 AND place <= 12)
    UNION ALL
    SELECT market_id, quarter, start_quarter, 'Others',
           coalesce(sum(net_adds) FILTER (net_adds > 0 AND place > 12), 0)::BIGINT, true
    FROM pairs LEFT JOIN ranked USING (market_id, quarter, start_quarter) GROUP BY market_id, quarter, start_quarter
)
SELECT market_id, quarter,
       row_number() OVER (PARTITION BY market_id, quarter ORDER BY is_residual, net_adds DESC, actor) AS position,
       start_quarter, actor, net_adds, is_residual
FROM entries"""


def share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute share changes for each market's largest actors, with a residual row for the rest."""
    quarantine_dir = quarantine_folder(spark, "share_shift")
    return ledgers.share_shift(
        read_panel(spark, data_dir), quarantine_dir=quarantine_dir
    )


SHARE_SHIFT_SQL = f"""WITH {COHORT_CTE}
SELECT market_id, size_rank AS position, actor, share_start, share_end, share_delta, false AS is_residual
FROM cohort_shares WHERE size_rank <= 12
UNION ALL
SELECT market_id, least(count(actor), 12) + 1, 'Others',
       if(count(actor) > 12, sum(share_start) FILTER (size_rank > 12), 0),
       if(count(actor) > 12, sum(share_end) FILTER (size_rank > 12), 0),
       if(count(actor) > 12, sum(share_delta) FILTER (size_rank > 12), 0), true
FROM compared_markets LEFT JOIN cohort_shares USING (market_id) GROUP BY market_id"""


def share_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tiles of each market's share treemap."""
    return ledgers.share_tiles(read_panel(spark, data_dir))


SHARE_TILES_SQL = f"""WITH {COHORT_CTE}
SELECT market_id, actor, share_end, share_delta,
       end_value / nullif(sum(end_value) OVER (PARTITION BY market_id), 0) AS tile_area
FROM cohort_shares WHERE size_rank <= 12"""


def two_period_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and share changes for every actor present in both quarters."""
    quarantine_dir = quarantine_folder(spark, "two_period_cohort")
    return cohort.two_period_cohort(
        read_panel(spark, data_dir), quarantine_dir=quarantine_dir
    )


TWO_PERIOD_COHORT_SQL = f"""WITH {COHORT_CTE}
SELECT market_id, actor, start_value, end_value, net_adds, share_start, share_end, share_delta FROM cohort_shares"""


def gainers_decliners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gross gains and gross losses per market."""
    return cohort.gainers_decliners(cohort.cohort(read_panel(spark, data_dir)))


GAINERS_DECLINERS_SQL = f"""WITH {COHORT_CTE}
SELECT market_id, count(*) FILTER (net_adds > 0) AS gainers, count(*) FILTER (net_adds < 0) AS decliners,
       count(*) FILTER (net_adds = 0) AS unchanged, sum(greatest(net_adds, 0))::BIGINT AS gains,
       sum(least(net_adds, 0))::BIGINT AS losses, sum(net_adds)::BIGINT AS net_adds
FROM cohort GROUP BY market_id"""


def top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 gainers by net adds across all markets."""
    return cohort.top_gainers(cohort.cohort(read_panel(spark, data_dir)))


TOP_GAINERS_SQL = f"""WITH {COHORT_CTE}
SELECT row_number() OVER (ORDER BY net_adds DESC, actor) AS position, *
FROM (SELECT actor, sum(net_adds)::BIGINT AS net_adds, count(*) AS n_markets FROM cohort GROUP BY actor)
WHERE net_adds > 0 QUALIFY position <= 12"""


def volume_vs_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each market's actors by the direction of their volume and share changes."""
    return cohort.volume_vs_share(read_panel(spark, data_dir))


VOLUME_VS_SHARE_SQL = f"""WITH {COHORT_CTE}
SELECT market_id, ['down', 'flat', 'up'][sign(net_adds) + 2] AS volume_move,
       ['down', 'flat', 'up'][sign(end_value * start_total - start_value * end_total) + 2] AS share_move,
       count(*) AS n_actors, sum(net_adds)::BIGINT AS net_adds, sum(share_delta) AS share_delta
FROM cohort_shares WHERE start_total > 0 AND end_total > 0 GROUP BY 1, 2, 3"""


def market_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each market's start and end totals by cohort change, entrants, leavers and duplicate keys."""
    return cohort.market_bridge(read_panel(spark, data_dir))


MARKET_BRIDGE_SQL = f"""WITH {COHORT_CTE}, actors AS (
    SELECT market_id, sum(subscribers) FILTER (quarter = '2021Q4') AS earlier,
           sum(subscribers) FILTER (quarter = '2022Q4') AS later, coalesce(later, 0) - coalesce(earlier, 0) AS change,
           greatest(count(*) FILTER (quarter = '2021Q4'), count(*) FILTER (quarter = '2022Q4')) > 1 AS repeated
    FROM subscriber_panel JOIN compared_markets USING (market_id) GROUP BY market_id, actor
)
SELECT market_id, coalesce(sum(earlier), 0)::BIGINT AS start_total,
       sum(if(NOT repeated AND earlier IS NOT NULL AND later IS NOT NULL, change, 0))::BIGINT AS cohort_change,
       sum(if(NOT repeated AND earlier IS NULL, change, 0))::BIGINT AS entrants,
       sum(if(NOT repeated AND later IS NULL, change, 0))::BIGINT AS leavers,
       sum(if(repeated, change, 0))::BIGINT AS unresolved, coalesce(sum(later), 0)::BIGINT AS end_total
FROM actors GROUP BY market_id"""
