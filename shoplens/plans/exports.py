"""Plans that write stored tables or files and return what a reader sees.

Each has a fixed place below the session's shared folder (``spark.checkpoint.dir``);
a run replaces what readers find there, and nothing is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import cleaning
from shoplens.plans import clickstream, customers, jobs, revenue
from shoplens.session import table_dir
from shoplens.sources import files, two_way
from shoplens.sources import tables as T
from shoplens.sources.schemas import schema


def write_clustered_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions written range-clustered by user, newest start first; read back."""
    target = table_dir(spark, "user_sessions")
    sessions = cleaning.distinct_sessions(jobs.read_declared(spark, root, T.SESSIONS))
    files.write_clustered(sessions, target, "user_id", "start_time")
    return files.read_table(spark, target).select("session_id", "user_id", "start_time", "conversion_status")


def session_store_lookup(spark: SparkSession, root: str, user_id: str = "user_000000007") -> DataFrame:
    """All sessions of one user, newest first, from the files of the stored sessions that can hold them."""
    target = table_dir(spark, "sessions_by_user")
    sessions = cleaning.distinct_sessions(jobs.read_declared(spark, root, T.SESSIONS))
    files.write_with_ranges(sessions, target, "user_id", "start_time")
    return files.read_key(spark, target, "user_id", user_id).orderBy(F.desc("start_time"), "session_id")


def two_way_session_lookup(spark: SparkSession, root: str, user_id: str = "user_000000007",
                           date: dt.date = dt.date(2026, 8, 15)) -> DataFrame:
    """The sessions of one user and those of one day, from one stored table that serves both.

    ``<target>/_lookups`` has the number of files stored and read for each.
    """
    target = table_dir(spark, "sessions_two_way")
    two_way.write_two_way(jobs.read_declared(spark, root, T.SESSIONS), target, "session_id", "user_id", "start_time")
    columns = ["session_id", "user_id", "start_time", "duration_seconds", "conversion_status"]
    of_user = two_way.rows_of_key(spark, target, "user_id", user_id).select(F.lit("user").alias("lookup"), *columns)
    return of_user.union(two_way.rows_of_day(spark, target, "start_time", date).select(F.lit("date"), *columns))


def write_state_revenue_csv(spark: SparkSession, root: str) -> DataFrame:
    """State revenue written as a headed CSV result and read back with its declared schema."""
    target = table_dir(spark, "state_revenue_csv")
    files.write_result_csv(revenue.state_revenue(spark, root), target)
    return files.read_result_csv(spark, target, files.STATE_REVENUE_CSV_SCHEMA)


def write_sessions_json(spark: SparkSession, root: str, rows_per_file: int = 100_000) -> DataFrame:
    """web_sessions exported as JSON Lines under the row cap; rows per written file."""
    target = table_dir(spark, "sessions_json")
    sessions = jobs.read_declared(spark, root, T.SESSIONS)
    path = files.write_json_chunks(sessions, target, rows_per_file)
    return files.file_row_counts(spark, path, schema(T.SESSIONS))


def user_documents(spark: SparkSession, root: str) -> DataFrame:
    """Full user documents, stored in place of those of the last run."""
    target = table_dir(spark, "user_documents")
    files.replace_table(customers.full_user_documents(spark, root), target)
    return files.read_table(spark, target)


def spark_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.spark_analysis_job(spark, root, table_dir(spark, "spark_analysis"))


def document_store_load(spark: SparkSession, root: str) -> DataFrame:
    return jobs.document_store_load(spark, root, table_dir(spark, "document_store"))


def clickstream_store_load(spark: SparkSession, root: str) -> DataFrame:
    return jobs.clickstream_store_load(spark, [T.table_path(root, T.SESSIONS)], table_dir(spark, "clickstream"))


def replace_products(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Full reload of the product table into ``target``; returns the visible table."""
    target = target or table_dir(spark, "products")
    products = jobs.read_declared(spark, root, T.PRODUCTS).select(
        "product_id", "name", "category_id", "base_price", "current_stock", "is_active")
    files.replace_table(products, target)
    return files.read_table(spark, target)


WRITE_CLUSTERED_SQL = """
SELECT DISTINCT session_id, user_id, start_time, conversion_status FROM web_sessions
"""

WRITE_RESULT_CSV_SQL = revenue.STATE_REVENUE_SQL

SESSION_STORE_LOOKUP_SQL = """
SELECT DISTINCT * FROM web_sessions WHERE user_id = 'user_000000007'
"""

TWO_WAY_SESSION_LOOKUP_SQL = """
WITH s AS (SELECT DISTINCT session_id, user_id, start_time, duration_seconds, conversion_status FROM web_sessions)
SELECT 'user' AS lookup, * FROM s WHERE user_id = 'user_000000007'
UNION ALL SELECT 'date', * FROM s WHERE CAST(timezone('UTC', start_time) AS DATE) = DATE '2026-08-15'
"""

DOCUMENT_STORE_LOAD_SQL = customers.USER_DOCUMENTS_SQL

CLICKSTREAM_STORE_LOAD_SQL = clickstream.PRODUCT_DAILY_METRICS_SQL
