"""Rules that the loaded tables keep among each other.

Every table is marked with the rules that each of its records breaks, so that broken
records can be set apart whole.  A null id or date breaks no rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.frames import distinct_by
from shoplens.operators.cleaning import distinct_orders

RULES = {
    "orders": ("order_user", "order_session", "order_product", "order_subtotal", "order_total"),
    "sessions": ("session_user",),
    "products": ("product_category",),
    "users": ("user_dates",),
}
IDS = {"orders": "transaction_id", "sessions": "session_id", "products": "product_id", "users": "user_id"}


def _looked_up(records: DataFrame, others: DataFrame, key: str, found: str) -> DataFrame:
    """``records`` with a flag ``found``; ``others`` holds each key once."""
    return records.join(others.select(key, F.lit(True).alias(found)), key, "left")


def _marked(records: DataFrame, columns: list[str], **broken: Column) -> DataFrame:
    """The records' columns and ``broken_rules``, the names of the conditions that hold."""
    rules = F.array_compact(F.array(*(F.when(condition, rule) for rule, condition in broken.items())))
    return records.select(*columns, rules.alias("broken_rules"))


def marked_orders(transactions: DataFrame, users: DataFrame, sessions: DataFrame, products: DataFrame) -> DataFrame:
    orders = distinct_orders(transactions)
    lines = orders.select("transaction_id", F.explode("items.product_id").alias("product_id")).where("product_id IS NOT NULL")
    unknown = lines.join(products, "product_id", "left_anti").select("transaction_id").distinct()
    known = _looked_up(_looked_up(orders, users, "user_id", "_user"), sessions.select("session_id").distinct(), "session_id", "_session")
    known = _looked_up(known, unknown, "transaction_id", "_unknown_product")
    lines_total = F.aggregate("items", F.lit(0).cast("decimal(28,2)"),
                              lambda total, item: (total + F.coalesce(item["subtotal"], F.lit(0))).cast("decimal(28,2)"))
    return _marked(
        known, transactions.columns,
        order_user=F.col("user_id").isNotNull() & F.col("_user").isNull(),
        order_session=F.col("session_id").isNotNull() & F.col("_session").isNull(),
        order_product=F.col("_unknown_product"),
        order_subtotal=F.col("subtotal") != F.coalesce(lines_total, F.lit(0)),
        order_total=F.col("total") != F.col("subtotal") - F.col("discount"))


def marked_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    known = _looked_up(distinct_by(sessions, "session_id"), users, "user_id", "_user")
    return _marked(known, sessions.columns, session_user=F.col("user_id").isNotNull() & F.col("_user").isNull())


def marked_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    known = _looked_up(products, categories, "category_id", "_category")
    return _marked(known, products.columns, product_category=F.col("category_id").isNotNull() & F.col("_category").isNull())


def marked_users(users: DataFrame) -> DataFrame:
    return _marked(users, users.columns, user_dates=F.col("last_active") < F.col("registration_date"))


def broken(marked: DataFrame, table: str) -> DataFrame:
    """One row (rule, record_id) per record and rule that it breaks."""
    return marked.select(F.explode("broken_rules").alias("rule"), F.col(IDS[table]).alias("record_id"))


def rule_counts(marked: DataFrame, table: str) -> DataFrame:
    """Per rule of the table: records checked and records that break it, zeros included."""
    counts = marked.agg(F.count("*").alias("checked"), *(
        F.count_if(F.array_contains("broken_rules", rule)).alias(rule) for rule in RULES[table]))
    rows = F.array(*(F.struct(F.lit(rule).alias("rule"), "checked", F.col(rule).alias("broken")) for rule in RULES[table]))
    return counts.select(F.inline(rows))
