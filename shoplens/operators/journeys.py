"""Purchase journeys: the click path of the session an order was placed from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.cleaning import distinct_orders, distinct_sessions

CART_PAGES = ("cart", "checkout", "confirmation")


def cart_summary(cart: str = "cart_contents"):
    """'ID xQ, ...' over cart entries by product id ('?' for no quantity), or 'empty'."""
    entries = F.array_sort(F.map_entries(F.col(cart)))
    text = F.array_join(
        F.transform(entries, lambda e: F.concat(e["key"], F.lit(" x"),
                                                F.coalesce(e["value"]["quantity"].cast("string"), F.lit("?")))),
        ", ",
    )
    return F.when(F.coalesce(F.size(F.col(cart)), F.lit(0)) > 0, text).otherwise(F.lit("empty"))


def purchase_journey(transactions: DataFrame, sessions: DataFrame) -> DataFrame:
    """For every order matched to its session (same session_id and user_id), one row
    per page view: step number by (timestamp, position) and a context label.

    Steps are numbered by sorting the view array inside the row, so there is
    no per-order window; the only shuffles are de-duplication and the join,
    both keyed by session.
    """
    orders = distinct_orders(transactions.select("transaction_id", "session_id", "user_id", "total", "items"))
    orders = orders.filter(F.col("session_id").isNotNull() & F.col("user_id").isNotNull()).select(
        "transaction_id", "session_id", "user_id", "total", F.size("items").cast("int").alias("items_purchased")
    )
    s = distinct_sessions(sessions.select("session_id", "user_id", "page_views", "cart_contents"))
    s = s.select(
        "session_id", "user_id", cart_summary().alias("_cart"),
        F.array_sort(F.transform("page_views", lambda v, i: F.struct(v["timestamp"].alias("ts"), i.alias("pos"),
                                                                     v.alias("v")))).alias("_views"),
    )
    j = orders.join(s, ["session_id", "user_id"])
    steps = j.select("transaction_id", "session_id", "user_id", "total", "items_purchased", "_cart",
                     F.posexplode("_views").alias("_i", "_e"))
    v = F.col("_e.v")
    context = (
        F.when(v["product_id"].isNotNull(), F.concat(F.lit("product="), v["product_id"]))
        .when(v["category_id"].isNotNull(), F.concat(F.lit("category="), v["category_id"]))
        .when(v["page_type"].isin(*CART_PAGES), F.concat(F.lit("cart=["), F.col("_cart"), F.lit("]")))
        .otherwise(F.lit("-"))
    )
    return steps.select(
        "transaction_id", (F.col("_i") + 1).cast("int").alias("step"), "session_id", "user_id", "total",
        "items_purchased", v["timestamp"].alias("view_time"), v["page_type"].alias("page_type"),
        context.alias("context"),
    )


def unmatched_session_orders(transactions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Orders naming a session that does not exist for that user."""
    orders = distinct_orders(
        transactions.filter(F.col("session_id").isNotNull()).select("transaction_id", "session_id", "user_id", "status")
    )
    s = sessions.select("session_id", "user_id")
    return orders.join(s, ["session_id", "user_id"], "left_anti").select(
        "transaction_id", "session_id", "user_id", "status"
    )
