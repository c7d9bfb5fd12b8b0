"""Access to the stored shop tables (one Parquet dataset per table).

``root`` is the folder that holds ``<table>.parquet`` datasets.  Reads are
lazy; Catalyst prunes nested columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATEGORIES = "shop_categories"
PRODUCTS = "shop_products"
USERS = "shop_users"
SESSIONS = "web_sessions"
TRANSACTIONS = "shop_transactions"
PAGE_EVENTS = "page_events"

ALL = (CATEGORIES, PRODUCTS, USERS, SESSIONS, TRANSACTIONS, PAGE_EVENTS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def categories(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, CATEGORIES)


def products(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, PRODUCTS)


def users(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, USERS)


def sessions(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, SESSIONS)


def transactions(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, TRANSACTIONS)


def page_events(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, PAGE_EVENTS)


def register_views(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Expose the cleaned tables to ad hoc SQL as temporary views.

    Views: categories, products, users, sessions, transactions (one row per
    key, ids present) and page_events (one row per event).  They are lazy, so
    a SQL query only scans the columns and rows it needs.
    """
    from shoplens.operators import cleaning, tracker

    views = {
        "categories": categories(spark, root),
        "products": products(spark, root),
        "users": cleaning.clean_users(users(spark, root)),
        "sessions": cleaning.clean_sessions(sessions(spark, root)),
        "transactions": cleaning.clean_transactions(transactions(spark, root)),
        "page_events": tracker.distinct_events(page_events(spark, root)),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in views]
