"""The chance that a user orders within the next weeks, learned from an earlier date.

Everything about a user is worked out as of a cutoff, from the weeks before it.  The
model is trained as of one period earlier, whose outcome is known by the cutoff,
so nothing that happens later can reach a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import cart_size
from shoplens.operators.cleaning import COMPLETED, distinct_orders

FEATURES = ["visits", "recent_visits", "carts", "bought_visits", "orders", "recent_orders", "open_orders", "spent", "quiet_days"]


def _activity(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows (user_id, at, what, amount): ended visits and placed orders, each once."""
    ended = F.coalesce("end_time", F.col("start_time") + F.make_dt_interval(secs=F.col("duration_seconds")))
    visits = sessions.select("session_id", "user_id", ended.alias("at"), F.when(
        F.col("conversion_status") == "converted", "bought").when(cart_size("cart_contents") > 0, "cart").otherwise("visit").alias("what")).distinct()
    sold = F.when(F.col("status") == COMPLETED, "order").otherwise("open")
    placed = orders.select("user_id", F.col("timestamp").alias("at"), sold.alias("what"), F.col("total").cast("double").alias("amount"))
    return visits.select("user_id", "at", "what", F.lit(0.0).alias("amount")).union(placed).where("user_id IS NOT NULL AND at IS NOT NULL")


def _as_of(activity: DataFrame, users: DataFrame, cutoff: dt.datetime, days: int) -> DataFrame:
    """``FEATURES`` of every user from the ``days`` before the cutoff; users without activity have none of it."""
    before = activity.where((F.col("at") < F.lit(cutoff)) & (F.col("at") >= F.lit(cutoff - dt.timedelta(days=days))))
    recent = F.col("at") >= F.lit(cutoff - dt.timedelta(days=days / 4))
    visit, order = F.col("what").isin("visit", "cart", "bought"), F.col("what") == "order"
    age = (F.lit(cutoff).cast("double") - F.max("at").cast("double")) / 86400
    sums = before.groupBy("user_id").agg(
        F.count_if(visit).alias("visits"), F.count_if(visit & recent).alias("recent_visits"), F.count_if(F.col("what") == "cart").alias("carts"),
        F.count_if(F.col("what") == "bought").alias("bought_visits"), F.count_if(order).alias("orders"),
        F.count_if(order & recent).alias("recent_orders"), F.count_if(F.col("what") == "open").alias("open_orders"),
        F.sum(F.when(order, F.col("amount")).otherwise(0)).alias("spent"), age.alias("quiet_days"))
    known = users.select("user_id").join(sums, "user_id", "left")
    return known.select("user_id", *(F.log1p(F.coalesce(c, F.lit(float(days) if c == "quiet_days" else 0.0))).alias(c) for c in FEATURES))


def purchase_propensity(users: DataFrame, sessions: DataFrame, transactions: DataFrame, cutoff: dt.datetime, days: int = 30) -> DataFrame:
    """Rows (user_id, score): the chance of a completed order in the ``days`` from the cutoff on, for every user."""
    orders = distinct_orders(transactions.select("transaction_id", "user_id", "timestamp", "status", "total"))
    activity = _activity(sessions, orders)
    earlier = cutoff - dt.timedelta(days=days)
    buyers = activity.where((F.col("what") == "order") & (F.col("at") >= F.lit(earlier)) & (F.col("at") < F.lit(cutoff))).select(
        "user_id", F.lit(1.0).alias("bought")).distinct()
    examples = _as_of(activity, users, earlier, days).join(buyers, "user_id", "left").withColumn("label", F.coalesce("bought", F.lit(0.0)))
    asked = _as_of(activity, users, cutoff, days)
    bought, total = examples.agg(F.sum("label"), F.count("*")).first()
    if not bought or bought == total:  # nothing to tell users apart by
        return asked.select("user_id", F.lit(((bought or 0) + 1) / (total + 2)).alias("score"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.02, maxIter=50)]).fit(examples)
    return model.transform(asked).select("user_id", vector_to_array("probability")[1].alias("score"))
