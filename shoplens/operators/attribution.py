"""Credit for orders: the visit and traffic source that led to each.

Most orders don't name a session.  They go to the buyer's latest visit before them,
found without pairing visits with orders: both are put in one line by time,
and every order takes the last visit in front of it.  A user's line is cut into
hours, so that an account with very many visits is spread over as many tasks; what an
hour lacks comes from the last visit of the hours before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY
from shoplens.operators.cleaning import completed_transactions

DIRECT = "direct"
BY_SESSION, BY_LAST_VISIT, BY_NONE = "session", "last_visit", "none"
HOUR = 3_600_000_000


def last_visits(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """``orders`` with ``visit``: the user's latest (session_id, referrer) that started at or before the order.

    Both hold user_id, and a time ``timestamp`` or ``start_time``.  Of visits with equal
    start times the smaller session_id counts.  Orders without a user or time are left out.
    """
    # The least of these is the latest visit; of equally late ones that with the smallest id.
    visit = F.struct((-F.unix_micros("start_time")).alias("ago"), "session_id", "referrer")
    stops = visits.select("user_id", F.unix_micros("start_time").alias("at"), visit.alias("visit"))
    asked = orders.select("user_id", F.unix_micros("timestamp").alias("at"), F.struct(*orders.columns).alias("order"))
    line = stops.unionByName(asked, allowMissingColumns=True).where("user_id IS NOT NULL AND at IS NOT NULL")
    line = line.withColumn("hour", F.floor(F.col("at") / HOUR))

    hours = line.groupBy("user_id", "hour").agg(F.min("visit").alias("latest"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("user_id", "hour", F.min("latest").over(earlier).alias("earlier"))

    # Rows of equal time are taken together, so a visit counts for an order of the same moment.
    so_far = Window.partitionBy("user_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    seen = line.withColumn("visit", F.min("visit").over(so_far)).where("order IS NOT NULL")
    found = seen.join(hours, ["user_id", "hour"]).select("order.*", F.coalesce("visit", "earlier").alias("visit"))
    return found.withColumn("visit", F.struct("visit.session_id", "visit.referrer"))


def order_attribution(transactions: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per completed order: the session it is credited to, by which rule, and that session's referrer."""
    orders = completed_transactions(transactions).select("transaction_id", "session_id", "user_id", "timestamp", "total")
    visits = sessions.select("session_id", "user_id", "start_time", F.coalesce("referrer", F.lit(DIRECT)).alias("referrer")).distinct()

    named = orders.where("session_id IS NOT NULL").join(visits.select("session_id", "referrer"), "session_id", "left")
    by_session = named.where("referrer IS NOT NULL").select(
        "transaction_id", F.col("session_id").alias("credited_session_id"), F.lit(BY_SESSION).alias("credited_by"), "referrer", "total")

    rest = orders.where("session_id IS NULL").select("transaction_id", "user_id", "timestamp", "total").union(
        named.where("referrer IS NULL").select("transaction_id", "user_id", "timestamp", "total"))
    no_place = "user_id IS NULL OR timestamp IS NULL"
    visit = F.lit(None).cast("struct<session_id:string,referrer:string>")
    others = last_visits(rest, visits).unionByName(rest.where(no_place).withColumn("visit", visit))
    found = F.col("visit.session_id").isNotNull()
    return by_session.union(others.select(
        "transaction_id", F.col("visit.session_id"), F.when(found, BY_LAST_VISIT).otherwise(BY_NONE), "visit.referrer", "total"))


def revenue_per_referrer(attributed: DataFrame) -> DataFrame:
    """Orders and revenue per traffic source and rule; orders that no visit led to have a null referrer."""
    return attributed.groupBy("referrer", "credited_by").agg(
        F.count("*").alias("orders"), F.sum("total").cast(MONEY).alias("revenue"))
