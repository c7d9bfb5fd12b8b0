"""Conversion funnels over sessions and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import cart_size, pct
from shoplens.functions.frames import one_row
from shoplens.operators.cleaning import COMPLETED


def _session_stages(sessions: DataFrame) -> DataFrame:
    per_session = sessions.groupBy("session_id").agg(F.max(cart_size("cart_contents") > 0).alias("has_cart"))
    return per_session.agg(F.count("*").alias("total_sessions"),
                           F.count_if("has_cart").alias("cart_sessions"))


def _with_rates(row: DataFrame) -> DataFrame:
    return row.filter(F.col("total_sessions") > 0).select(
        "total_sessions", "cart_sessions", "purchases",
        pct("cart_sessions", "total_sessions").alias("view_to_cart_rate"),
        pct("purchases", "cart_sessions").alias("cart_to_purchase_rate"),
        pct("purchases", "total_sessions").alias("overall_conversion"),
    )


def conversion_funnel(sessions: DataFrame, transactions: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Sessions, sessions with a cart, completed purchases (linked or not) and the rates.

    Stages are independent counts, so rates may exceed 100.  No row when
    there are no sessions.
    """
    stages = _session_stages(sessions.select("session_id", "cart_contents"))
    purchases = (
        transactions.filter(F.col("status") == F.lit(status)).select("transaction_id").distinct()
        .agg(F.count("*").alias("purchases"))
    )
    return _with_rates(one_row(stages, purchases))


def attributed_funnel(sessions: DataFrame, transactions: DataFrame, status: str = COMPLETED) -> DataFrame:
    """As the funnel, but purchases count only orders linked to a session that held a cart."""
    s = sessions.select("session_id", "cart_contents")
    stages = _session_stages(s)
    cart_ids = s.filter(cart_size("cart_contents") > 0).select("session_id").distinct()
    linked = (
        transactions.filter((F.col("status") == F.lit(status)) & F.col("session_id").isNotNull())
        .select("transaction_id", "session_id")
        .join(cart_ids, "session_id", "left_semi")
        .select("transaction_id").distinct()
        .agg(F.count("*").alias("purchases"))
    )
    return _with_rates(one_row(stages, linked))
