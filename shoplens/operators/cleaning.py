"""Typed, de-duplicated views of the raw tables and simple order filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import cart_size
from shoplens.functions.frames import distinct_by

COMPLETED = "completed"


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session_id (stored repeats are identical copies)."""
    return distinct_by(sessions, "session_id")


def distinct_orders(transactions: DataFrame) -> DataFrame:
    """One row per transaction_id (stored repeats are identical copies)."""
    return distinct_by(transactions.filter(F.col("transaction_id").isNotNull()), "transaction_id")


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with a null referrer read as 'direct', device type and state pulled out.

    Every row is kept on its own merits: a bad value nulls that field only.
    """
    s = sessions.select(
        "session_id", "user_id", "start_time", "end_time", "duration_seconds",
        F.coalesce(F.col("referrer"), F.lit("direct")).alias("referrer"),
        "conversion_status",
        F.col("device_profile.type").alias("device_type"),
        F.col("geo_data.state").alias("state"),
    )
    return distinct_by(s, "session_id")


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Orders with both ids present, one row per transaction_id, all statuses."""
    t = transactions.filter(F.col("transaction_id").isNotNull() & F.col("user_id").isNotNull()).select(
        "transaction_id", "session_id", "user_id", "timestamp", "subtotal", "discount", "total",
        "payment_method", "status",
    )
    return distinct_by(t, "transaction_id")


def clean_users(users: DataFrame) -> DataFrame:
    """Users with city, state and country lifted out of geo_data, values as stored.

    The user table holds each user_id once, so this is a pure projection
    with no shuffle.
    """
    return users.select(
        "user_id",
        F.col("geo_data.state").alias("state"),
        F.col("geo_data.city").alias("city"),
        F.col("geo_data.country").alias("country"),
        "registration_date", "last_active",
    )


def completed_transactions(transactions: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Orders whose status equals ``status`` exactly (case and spaces count).

    The filter sits below the de-duplication so it reaches the Parquet scan.
    """
    t = transactions.filter(F.col("status") == F.lit(status)).select(
        "transaction_id", "user_id", "session_id", "timestamp", "total"
    )
    return distinct_orders(t)


def sessions_with_cart(sessions: DataFrame) -> DataFrame:
    """has_cart is true when the stored cart holds at least one entry."""
    s = sessions.select("session_id", (cart_size("cart_contents") > 0).alias("has_cart"))
    return distinct_by(s, "session_id")


def session_device_profile(sessions: DataFrame) -> DataFrame:
    """The device family of every session (the 'device' column family)."""
    s = sessions.select("session_id", F.col("device_profile.type").alias("type"),
                        F.col("device_profile.os").alias("os"), F.col("device_profile.browser").alias("browser"))
    return distinct_by(s, "session_id")


def user_transactions(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Orders (all statuses) with their buyer's place; unknown buyers drop out."""
    orders = distinct_orders(transactions.select("transaction_id", "user_id", "status", "total", "timestamp"))
    u = users.select("user_id", F.col("geo_data.state").alias("state"), F.col("geo_data.city").alias("city"),
                     F.col("geo_data.country").alias("country"))
    return orders.join(u, "user_id").select(
        "transaction_id", "user_id", "status", "total", "timestamp", "state", "city", "country"
    )


def lookup_user_transactions(transactions: DataFrame, user_id: str) -> DataFrame:
    """Every order of one user, any status; the equality filter is pushed to the scan."""
    t = transactions.filter(F.col("user_id") == F.lit(user_id)).select(
        "transaction_id", "session_id", "timestamp", "status", "total"
    )
    return distinct_orders(t)


def lookup_transaction(transactions: DataFrame, transaction_id: str) -> DataFrame:
    """One order by id (the equality filter reaches the Parquet scan)."""
    return distinct_orders(transactions.filter(F.col("transaction_id") == F.lit(transaction_id)))


def sample_transaction(transactions: DataFrame, status: str = COMPLETED) -> DataFrame:
    """The completed order with the smallest transaction_id: a deterministic sample."""
    return (
        transactions.filter((F.col("status") == F.lit(status)) & F.col("transaction_id").isNotNull())
        .select("transaction_id", "user_id", "session_id")
        .orderBy("transaction_id")
        .limit(1)
    )
