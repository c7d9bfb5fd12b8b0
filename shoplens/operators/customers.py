"""Customer lifetime value, quantile segmentation and user documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY
from shoplens.functions.frames import attach_row, distinct_by
from shoplens.functions.quantiles import rank_quantiles
from shoplens.operators.cleaning import COMPLETED, completed_transactions

VALUE_TAGS = ("high_value", "medium_value", "low_value")
FREQUENCY_TAGS = ("frequent_buyer", "regular_buyer", "new_buyer")
HIGH_Q = 0.8
MID_Q = 0.4

TAGS_TYPE = "array<string>"


def user_lifetime_summary(transactions: DataFrame, status: str = COMPLETED,
                          already_distinct: bool = False) -> DataFrame:
    """Per buyer over distinct completed orders: spend, count, first/last purchase, mean order.

    The order de-duplication shuffles on transaction_id; the per-user sum then
    runs with map-side partial aggregation, so a very active account does not
    overload one task.
    """
    if already_distinct:
        orders = transactions.filter(F.col("status") == F.lit(status))
    else:
        orders = completed_transactions(transactions, status)
    orders = orders.filter(F.col("user_id").isNotNull())
    agg = orders.groupBy("user_id").agg(
        F.sum("total").alias("_spent"),
        F.count("*").alias("transaction_count"),
        F.min("timestamp").alias("first_purchase"),
        F.max("timestamp").alias("last_purchase"),
    )
    return agg.select(
        "user_id",
        F.col("_spent").cast(MONEY).alias("total_spent"),
        "transaction_count",
        "first_purchase",
        "last_purchase",
        (F.col("_spent").cast("double") / F.col("transaction_count")).alias("avg_order_value"),
    )


def segmentation_thresholds(summary: DataFrame, high: float = HIGH_Q, mid: float = MID_Q) -> DataFrame:
    """p80 and p40 of buyer spend and order count by the rank rule; all 0 without buyers."""
    q = rank_quantiles(summary, ["total_spent", "transaction_count"], [high, mid])
    return q.select(
        F.coalesce(F.col("total_spent_0"), F.lit(0)).cast(MONEY).alias("spend_p80"),
        F.coalesce(F.col("total_spent_1"), F.lit(0)).cast(MONEY).alias("spend_p40"),
        F.coalesce(F.col("transaction_count_0"), F.lit(0)).cast("long").alias("count_p80"),
        F.coalesce(F.col("transaction_count_1"), F.lit(0)).cast("long").alias("count_p40"),
    )


def _tag(x, hi, mid, names):
    return (
        F.when(x >= hi, F.lit(names[0]))
        .when(x >= mid, F.lit(names[1]))
        .when(x > 0, F.lit(names[2]))
    )


def segmentation_tags(summary: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Value tag then frequency tag of every buyer (nulls left out of ``tags``)."""
    s = attach_row(summary.select("user_id", "total_spent", "transaction_count"), thresholds)
    s = s.select(
        "user_id", "total_spent", "transaction_count",
        _tag(F.col("total_spent"), F.col("spend_p80"), F.col("spend_p40"), VALUE_TAGS).alias("value_tag"),
        _tag(F.col("transaction_count"), F.col("count_p80"), F.col("count_p40"), FREQUENCY_TAGS).alias("frequency_tag"),
    )
    return s.withColumn("tags", F.array_compact(F.array("value_tag", "frequency_tag")))


def segment_summary(tags: DataFrame) -> DataFrame:
    """Per tag: buyers carrying it and their mean spend, largest first."""
    return (
        tags.select(F.explode("tags").alias("tag"), "total_spent")
        .groupBy("tag")
        .agg(F.count("*").alias("user_count"), F.avg(F.col("total_spent").cast("double")).alias("avg_spend"))
        .orderBy(F.desc("user_count"), "tag")
    )


def user_documents(users: DataFrame, summary: DataFrame, tags: DataFrame) -> DataFrame:
    """Every user with a lifetime summary and segmentation tags; non-buyers keep defaults."""
    buyers = summary.join(tags.select("user_id", "tags"), "user_id")
    u = users.select("user_id").join(buyers, "user_id", "left")
    return u.select(
        "user_id",
        F.coalesce(F.col("total_spent"), F.lit(0).cast(MONEY)).alias("total_spent"),
        F.coalesce(F.col("transaction_count"), F.lit(0).cast("long")).alias("transaction_count"),
        F.coalesce(F.col("avg_order_value"), F.lit(0.0)).alias("avg_order_value"),
        "first_purchase",
        "last_purchase",
        F.coalesce(F.col("tags"), F.array().cast(TAGS_TYPE)).alias("segmentation_tags"),
    )


def full_user_documents(users: DataFrame, summary: DataFrame, tags: DataFrame, preferred: DataFrame,
                        visits: DataFrame) -> DataFrame:
    """Every user with place, dates, lifetime summary, tags and latest sessions.

    ``summary``, ``tags``, ``preferred`` and ``visits`` have at most one row per
    user; where a user is missing, numbers are 0, lists empty and the rest null.
    """
    found = (
        users.join(user_documents(users.select("user_id").distinct(), summary, tags), "user_id")
        .join(preferred.select("user_id", "category_name"), "user_id", "left").join(visits, "user_id", "left"))
    return found.select(
        "user_id", "geo_data", "registration_date", "last_active",
        F.struct(
            F.coalesce("total_sessions", F.lit(0).cast("long")).alias("total_sessions"),
            F.col("transaction_count").alias("total_purchases"), "total_spent", "avg_order_value",
            F.col("category_name").alias("preferred_category"), F.col("first_purchase").alias("first_purchase_date"),
            F.col("last_purchase").alias("last_purchase_date")).alias("lifetime_summary"),
        "segmentation_tags", F.coalesce("recent_sessions", F.array().cast(TAGS_TYPE)).alias("recent_sessions"))


def users_with_tag(user_docs: DataFrame, tag: str | None = "high_value") -> DataFrame:
    """Users whose tags contain ``tag`` exactly, or any tag when ``tag`` is None."""
    cond = F.size("segmentation_tags") > 0 if tag is None else F.array_contains("segmentation_tags", F.lit(tag))
    return user_docs.filter(cond).select("user_id", "total_spent", "segmentation_tags")


def preferred_category(transactions: DataFrame, products: DataFrame, categories: DataFrame,
                       status: str = COMPLETED) -> DataFrame:
    """Per buyer, the category on most completed order lines (ties: name, then id).

    The fixed category table is ranked by (name, id) once; the per-user winner
    is the smallest (-count, rank), a partial aggregate without a window.
    """
    lines = (
        distinct_by(
            transactions.filter(F.col("status") == F.lit(status)).select("transaction_id", "user_id", "items"),
            "transaction_id")
        .filter(F.col("user_id").isNotNull())
        .select("user_id", F.explode("items").alias("it"))
        .select("user_id", F.col("it.product_id").alias("product_id"))
    )
    prod = products.select("product_id", "category_id")
    # The category table is small and fixed, so ranking it in one window is cheap.
    ranked = categories.select(
        "category_id", F.col("name").alias("category_name"),
        F.row_number().over(Window.orderBy("name", "category_id")).cast("long").alias("_rank"))
    counted = (
        lines.join(prod, "product_id")
        .join(F.broadcast(ranked.select("category_id", "_rank")), "category_id")
        .groupBy("user_id", "_rank")
        .agg(F.count("*").alias("line_count"))
    )
    best = counted.groupBy("user_id").agg(F.min(F.struct((-F.col("line_count")).alias("less"), "_rank")).alias("_best"))
    unpacked = best.select("user_id", F.col("_best._rank").alias("_rank"), (-F.col("_best.less")).alias("line_count"))
    return unpacked.join(F.broadcast(ranked), "_rank").select("user_id", "category_id", "category_name", "line_count")


# Spark's sketch answers the 1-based rank ceil(q*n); nudging q up by a hair makes
# that rank floor(q*n)+1, i.e. the zero-based position floor(q*n) of the rank rule.
_NUDGE = 1e-9


def approx_segmentation_thresholds(summary: DataFrame, high: float = HIGH_Q, mid: float = MID_Q,
                                   accuracy: int = 100000) -> DataFrame:
    """Thresholds from Spark's approximate percentile sketch (bounded memory, one pass)."""
    row = summary.agg(
        F.percentile_approx("total_spent", [high + _NUDGE, mid + _NUDGE], accuracy).alias("s"),
        F.percentile_approx("transaction_count", [high + _NUDGE, mid + _NUDGE], accuracy).alias("c"),
    )
    return row.select(
        F.coalesce(F.col("s")[0], F.lit(0)).cast(MONEY).alias("spend_p80"),
        F.coalesce(F.col("s")[1], F.lit(0)).cast(MONEY).alias("spend_p40"),
        F.coalesce(F.col("c")[0], F.lit(0)).cast("long").alias("count_p80"),
        F.coalesce(F.col("c")[1], F.lit(0)).cast("long").alias("count_p40"),
    )
