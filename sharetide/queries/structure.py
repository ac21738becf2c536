"""Market structure queries: market share, rankings and concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharetide.operators import structure
from sharetide.sources.tables import read_panel

ROW_SHARES_CTE = """
row_shares AS (
    SELECT *, subscribers / nullif(sum(subscribers) OVER (PARTITION BY market_id, quarter), 0) AS share,
           row_number() OVER (PARTITION BY market_id, quarter ORDER BY subscribers DESC NULLS LAST, actor) AS size_rank
    FROM subscriber_panel
)"""


def concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Herfindahl-Hirschman index (HHI) and the CR4 and CR8 concentration ratios per market and quarter."""
    return structure.concentration(read_panel(spark, data_dir))


CONCENTRATION_SQL = f"""WITH {ROW_SHARES_CTE}
SELECT market_id, quarter, coalesce(10000 * sum(share * share), 0) AS hhi,
       coalesce(sum(share) FILTER (size_rank <= 4), 0) AS cr4, coalesce(sum(share) FILTER (size_rank <= 8), 0) AS cr8
FROM row_shares GROUP BY market_id, quarter"""


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row with its share of subscribers in its market and quarter."""
    return structure.market_share(read_panel(spark, data_dir))


MARKET_SHARE_SQL = f"WITH {ROW_SHARES_CTE} SELECT market_id, actor, quarter, subscribers, share FROM row_shares"


def period_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all actors by subscribers within each market and quarter."""
    return structure.period_rank(read_panel(spark, data_dir))


PERIOD_RANK_SQL = f"WITH {ROW_SHARES_CTE} SELECT market_id, quarter, size_rank, actor, subscribers FROM row_shares"


def market_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight actors per market and quarter, as used in the concentration ratios."""
    return structure.market_leaders(read_panel(spark, data_dir))


MARKET_LEADERS_SQL = f"""WITH {ROW_SHARES_CTE}
SELECT market_id, quarter, size_rank, actor, subscribers, share,
       sum(share) OVER (PARTITION BY market_id, quarter ORDER BY size_rank) AS cumulative_share
FROM row_shares WHERE subscribers IS NOT NULL AND size_rank <= 8"""


def concentration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the direction and consistency of each market's concentration trend."""
    return structure.concentration_trend(concentration(spark, data_dir))


CONCENTRATION_TREND_SQL = f"""
SELECT market_id, count(*) AS n_quarters, arg_min(hhi, quarter) AS hhi_first, arg_max(hhi, quarter) AS hhi_last,
       arg_min(cr4, quarter) AS cr4_first, arg_max(cr4, quarter) AS cr4_last,
       count(*) FILTER (step < -1e-6) AS falling_steps, count(*) FILTER (step > 1e-6) AS rising_steps,
       n_quarters > 1 AND falling_steps = n_quarters - 1 AS always_falling,
       count(*) FILTER (hhi > 2500 + 1e-6) AS high_quarters
FROM (SELECT *, hhi - lag(hhi) OVER (PARTITION BY market_id ORDER BY quarter) AS step FROM ({CONCENTRATION_SQL}))
GROUP BY market_id"""


def hhi_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each market's HHI change from 2021Q4 to 2022Q4 by actor."""
    return structure.hhi_contributions(read_panel(spark, data_dir))


HHI_CONTRIBUTIONS_SQL = f"""WITH {ROW_SHARES_CTE}, compared AS (
    SELECT * FROM row_shares WHERE quarter IN ('2021Q4', '2022Q4') AND share IS NOT NULL
    QUALIFY count(DISTINCT quarter) OVER (PARTITION BY market_id) = 2
)
SELECT market_id, actor, 10000 * sum(if(quarter = '2021Q4', share * share, 0)) AS hhi_start,
       10000 * sum(if(quarter = '2022Q4', share * share, 0)) AS hhi_end, hhi_end - hhi_start AS hhi_delta
FROM compared GROUP BY market_id, actor"""
