"""Completed-order revenue by buyer state, its top states and their spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY, ratio_half_up
from shoplens.operators.cleaning import COMPLETED, distinct_orders

REVENUE_FLOOR = 10000
TOP_STATES = 10


def buyer_orders(transactions: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Distinct orders with both ids present and the exact status."""
    t = transactions.filter(
        F.col("transaction_id").isNotNull() & F.col("user_id").isNotNull() & (F.col("status") == F.lit(status))
    ).select("transaction_id", "user_id", "total")
    return distinct_orders(t)


def state_revenue(transactions: DataFrame, users: DataFrame, status: str = COMPLETED,
                  floor: float | None = REVENUE_FLOOR) -> DataFrame:
    """Per buyer state: distinct buyers, revenue after discount, mean order value.

    Orders are first summed per user (partial aggregation absorbs very active
    accounts), so the join with users carries one row per buyer instead of one
    per order, and a buyer counts once in its state by construction.
    """
    per_user = buyer_orders(transactions, status).groupBy("user_id").agg(
        F.sum("total").alias("_rev"), F.count("*").alias("_orders")
    )
    u = users.select("user_id", F.col("geo_data.state").alias("state"))
    joined = per_user.join(u, "user_id")
    agg = joined.groupBy("state").agg(
        F.count("*").alias("total_users"), F.sum("_rev").alias("_rev"), F.sum("_orders").alias("_orders")
    )
    out = agg.select(
        "state",
        "total_users",
        F.col("_rev").cast(MONEY).alias("total_revenue"),
        ratio_half_up("_rev", "_orders", 2).cast(MONEY).alias("avg_order_value"),
    )
    if floor is not None:
        out = out.filter(F.col("total_revenue") > F.lit(floor))
    return out


def top_states(state_rev: DataFrame, k: int = TOP_STATES) -> DataFrame:
    """The ``k`` states with the highest revenue, ties by state (nulls last)."""
    return state_rev.orderBy(F.desc("total_revenue"), F.asc_nulls_last("state")).limit(k)


def revenue_spread(states: DataFrame) -> DataFrame:
    """(max - min) / min * 100 of revenue, buyers and revenue per buyer; no row when empty."""
    per_buyer = F.col("total_revenue").cast("double") / F.col("total_users")

    def spread(hi, lo):
        return F.when(lo != 0, (hi - lo) / lo * 100.0)

    agg = states.agg(
        F.count("*").alias("_n"),
        F.max(F.col("total_revenue").cast("double")).alias("rmax"), F.min(F.col("total_revenue").cast("double")).alias("rmin"),
        F.max(F.col("total_users").cast("double")).alias("umax"), F.min(F.col("total_users").cast("double")).alias("umin"),
        F.max(per_buyer).alias("pmax"), F.min(per_buyer).alias("pmin"),
    )
    return agg.filter(F.col("_n") > 0).select(
        spread(F.col("rmax"), F.col("rmin")).alias("revenue_spread_pct"),
        spread(F.col("umax"), F.col("umin")).alias("buyers_spread_pct"),
        spread(F.col("pmax"), F.col("pmin")).alias("per_buyer_spread_pct"),
    )


def revenue_per_user(states: DataFrame) -> DataFrame:
    """Revenue per buyer (half-up to cents) for each top state."""
    return states.select(
        "state", "total_users", "total_revenue",
        F.round(F.col("total_revenue") / F.col("total_users"), 2).cast(MONEY).alias("revenue_per_buyer"),
    )


def approx_state_buyers(transactions: DataFrame, users: DataFrame, status: str = COMPLETED,
                        rsd: float = 0.01) -> DataFrame:
    """Per state: HyperLogLog++ estimate of distinct buyers next to exact revenue.

    The sketch merges map-side, so distinct buyers never need their own shuffle.
    """
    orders = buyer_orders(transactions, status)
    u = users.select("user_id", F.col("geo_data.state").alias("state"))
    return orders.join(u, "user_id").groupBy("state").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
        F.sum("total").cast(MONEY).alias("total_revenue"),
    )
