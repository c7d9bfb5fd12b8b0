"""Regional revenue plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import reports
from shoplens.operators import revenue as R
from shoplens.sources import tables as T


def state_revenue(spark: SparkSession, root: str, status: str = "completed",
                  floor: float | None = R.REVENUE_FLOOR) -> DataFrame:
    return R.state_revenue(T.transactions(spark, root), T.users(spark, root), status, floor)


def top_states(spark: SparkSession, root: str) -> DataFrame:
    """The state rows the batch analysis job writes: above the floor, top ten."""
    return R.top_states(state_revenue(spark, root))


def revenue_spread(spark: SparkSession, root: str) -> DataFrame:
    return R.revenue_spread(top_states(spark, root))


def revenue_per_user(spark: SparkSession, root: str) -> DataFrame:
    return R.revenue_per_user(top_states(spark, root))


def approx_state_buyers(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_state_buyers(T.transactions(spark, root), T.users(spark, root))


def label_regions(spark: SparkSession, root: str) -> DataFrame:
    return reports.label_regions(top_states(spark, root), reports.region_names(spark))


_STATES = """
WITH o AS (
  SELECT DISTINCT transaction_id, user_id, total FROM shop_transactions
  WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND status = 'completed'
),
s AS (
  SELECT u.geo_data.state AS state, count(DISTINCT o.user_id) AS total_users,
         CAST(sum(o.total) AS DECIMAL(18,2)) AS total_revenue,
         CAST(((CAST(sum(o.total) * 100 AS HUGEINT) * 2 + count(*)) // (2 * count(*))) AS DECIMAL(18,0))
           * CAST(0.01 AS DECIMAL(18,2)) AS avg_order_value
  FROM o JOIN shop_users u ON o.user_id = u.user_id GROUP BY 1
),
top AS (SELECT * FROM s WHERE total_revenue > 10000 ORDER BY total_revenue DESC, state ASC NULLS LAST LIMIT 10)
"""

STATE_REVENUE_SQL = _STATES + "SELECT * FROM s WHERE total_revenue > 10000"

TOP_STATES_SQL = _STATES + "SELECT * FROM top"

REVENUE_PER_USER_SQL = _STATES + """
SELECT state, total_users, total_revenue,
       CAST(((CAST(total_revenue * 100 AS HUGEINT) * 2 + total_users) // (2 * total_users)) AS DECIMAL(18,0))
         * CAST(0.01 AS DECIMAL(18,2)) AS revenue_per_buyer FROM top
"""

REVENUE_SPREAD_SQL = _STATES + """
SELECT (max(total_revenue) - min(total_revenue)) / nullif(min(total_revenue), 0) * 100.0 AS revenue_spread_pct,
       (max(total_users) - min(total_users)) / nullif(min(total_users), 0) * 100.0 AS buyers_spread_pct,
       (max(CAST(total_revenue AS DOUBLE) / total_users) - min(CAST(total_revenue AS DOUBLE) / total_users))
         / nullif(min(CAST(total_revenue AS DOUBLE) / total_users), 0) * 100.0 AS per_buyer_spread_pct
FROM top HAVING count(*) > 0
"""


def _region_values() -> str:
    rows = ", ".join("('{}', '{}')".format(code, name.replace("'", "''"))
                     for code, name in sorted(reports.STATE_NAMES.items()))
    return f"(VALUES {rows}) m(code, name)"


LABEL_REGIONS_SQL = _STATES + f"""
SELECT t.state, CASE WHEN t.state IS NULL THEN NULL ELSE coalesce(m.name, t.state) END AS region,
       t.total_revenue, CAST(t.total_revenue AS DOUBLE) / 1000000.0 AS revenue_m
FROM top t LEFT JOIN {_region_values()} ON t.state = m.code
"""
