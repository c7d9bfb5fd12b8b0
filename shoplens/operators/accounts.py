"""Accounts that belong together because they were used from the same network addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.graph import connected
from shoplens.operators.cleaning import distinct_orders


def address_links(sessions: DataFrame) -> DataFrame:
    """Links (a, b) from every user of an address to the smallest user there.

    They connect the same users as all pairs would, but an address that very many
    accounts share gives one link for each of them.
    """
    used = sessions.select(F.col("geo_data.ip_address").alias("address"), "user_id").where(
        "address != '' AND user_id IS NOT NULL").distinct()
    shared = used.groupBy("address").agg(F.min("user_id").alias("a"), F.max("user_id").alias("b")).where("a != b")
    return used.join(shared.select("address", "a"), "address").select("a", F.col("user_id").alias("b"))


def linked_accounts(sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rows (user_id, group_id, accounts, orders, discount) for every user who shares an address with another.

    Users joined by a chain of shared addresses are one group, named after its
    smallest user; orders of any status and their discounts are those of the whole group.
    """
    members = connected(address_links(sessions)).select(F.col("node").alias("user_id"), F.col("root").alias("group_id"))
    per_user = distinct_orders(transactions.select("transaction_id", "user_id", "discount")).groupBy("user_id").agg(
        F.count("*").alias("orders"), F.sum("discount").alias("discount"))
    groups = members.join(per_user, "user_id", "left").groupBy("group_id").agg(
        F.count("*").alias("accounts"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("discount"), F.lit(0)).cast("decimal(18,2)").alias("discount"))
    return members.join(groups, "group_id").select("user_id", "group_id", "accounts", "orders", "discount")
