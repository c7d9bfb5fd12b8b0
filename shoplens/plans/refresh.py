"""Stored tables that take in orders and sessions delivery by delivery.

``DeliveryStore`` holds the orders and session ids of every delivery, by day, and three
tables that are kept up to date: users' summaries, daily category sales and daily
business.  A delivery is first reduced to the orders and sessions that the days it
touches don't hold yet; their sums are then merged into the three tables, so
neither earlier deliveries nor other days are read again.  A late order simply
changes its own day.

Everything a delivery writes becomes visible at once, with a new version of the
``log``: one row per delivery with the places of its orders and sessions, and of the
tables as they were after it.  A delivery that is already in the log is passed over, and what a
stopped run left behind is never looked at.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY, utc_date
from shoplens.operators import audience, sales
from shoplens.operators.cleaning import COMPLETED, distinct_orders
from shoplens.sources import files, storage

LOG = "delivery string, number int, orders string, sessions string, unplaced string, users string, categories string, days string"
SESSION_DAYS = "session_id string, date date"
USERS = "user_id string, first_sale date, last_sale date, sales bigint, revenue decimal(18,2)"
CATEGORIES = ("date date, category_id string, category_name string, revenue decimal(18,2), units_sold bigint, "
              "transaction_count bigint")
DAYS = "date date, sessions bigint, orders bigint, sales bigint, revenue decimal(18,2)"


@dataclass
class DeliveryStore:
    spark: SparkSession
    target: str

    def log(self) -> list:
        """The deliveries taken in so far, in order."""
        if storage.current_version(self.spark, f"{self.target}/log") is None:
            return []
        return storage.read_current(self.spark, f"{self.target}/log", schema=LOG).orderBy("number").collect()

    def _write(self, rows: DataFrame, table: str, partition_by: str | None = None) -> str:
        if partition_by:  # a big day is spread over several files, small ones get one each
            rows = rows.repartitionByRange(partition_by, rows.columns[0])
        return storage.write_version(rows, f"{self.target}/{table}", partition_by=partition_by)

    def _read(self, path: str | None, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path) if path else self.spark.createDataFrame([], schema)

    def _new(self, rows: DataFrame, key: str, table: str, log: list) -> DataFrame:
        """The rows whose key isn't stored yet under the days that they fall on."""
        if not log:
            return rows
        days = [r["date"] for r in rows.select("date").distinct().collect()]
        # Each delivery's folder is partitioned by date, so only these days' files are opened.
        stored = reduce(DataFrame.union, [
            self.spark.read.schema(f"{key} string, date date").parquet(entry[table]).where(F.col("date").isin(days)) for entry in log])
        return rows.join(stored.select(key).distinct(), key, "left_anti")

    def take_in(self, delivery: str, orders: DataFrame, sessions: DataFrame, products: DataFrame,
                categories: DataFrame) -> None:
        """Add a delivery's orders (as in shop_transactions) and sessions (session_id, start_time).

        Orders without a timestamp are set aside in ``unplaced``.
        """
        log = self.log()
        if any(entry["delivery"] == delivery for entry in log):
            return
        placed = distinct_orders(orders).withColumn("date", utc_date("timestamp"))
        visits = sessions.select("session_id", utc_date("start_time").alias("date")).distinct()
        places = {
            "unplaced": self._write(placed.where("timestamp IS NULL").drop("date"), "unplaced"),
            "orders": self._write(self._new(placed.where("timestamp IS NOT NULL"), "transaction_id", "orders", log), "orders", "date"),
            "sessions": self._write(self._new(visits, "session_id", "sessions", log), "sessions", "date"),
        }
        fresh = self.spark.read.schema(placed.schema).parquet(places["orders"])
        visits = self._read(places["sessions"], SESSION_DAYS)
        last = log[-1].asDict() if log else {}
        merged = {
            "users": _merged_users(self._read(last.get("users"), USERS), fresh),
            "categories": _merged_categories(self._read(last.get("categories"), CATEGORIES), fresh, products, categories),
            "days": _merged_days(self._read(last.get("days"), DAYS), fresh, visits),
        }
        places |= {table: self._write(rows, table) for table, rows in merged.items()}
        entry = {"delivery": delivery, "number": len(log), **places}
        names = [part.split(" ")[0] for part in LOG.split(", ")]
        rows = [tuple(e) for e in log] + [tuple(entry[name] for name in names)]
        self._write(self.spark.createDataFrame(rows, LOG).coalesce(1), "log")

    def table(self, name: str) -> DataFrame:
        """``users``, ``categories`` or ``days`` as of the latest delivery."""
        log = self.log()
        return self._read(log[-1][name] if log else None, {"users": USERS, "categories": CATEGORIES, "days": DAYS}[name])

    def daily_business(self) -> DataFrame:
        """Each day's sessions, sales, revenue and new buyers, and buyers and revenue to date, from the stored tables alone."""
        won = self.table("users").groupBy(F.col("first_sale").alias("date")).agg(F.count("*").alias("new_buyers"))
        to_date = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
        days = self.table("days").join(won, "date", "left").withColumn("new_buyers", F.coalesce("new_buyers", F.lit(0)))
        return days.select(
            "date", "sessions", "sales", "revenue", "new_buyers", F.sum("new_buyers").over(to_date).alias("buyers_to_date"),
            F.sum("revenue").over(to_date).cast(MONEY).alias("revenue_to_date"))


def _merged_users(stored: DataFrame, orders: DataFrame) -> DataFrame:
    sold = orders.where((F.col("status") == COMPLETED) & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("date").alias("first_sale"), F.max("date").alias("last_sale"), F.count("*").alias("sales"),
        F.sum("total").cast(MONEY).alias("revenue"))
    return stored.union(sold).groupBy("user_id").agg(
        F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale"), F.sum("sales").alias("sales"),
        F.sum("revenue").cast(MONEY).alias("revenue"))


def _merged_categories(stored: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    sold = sales.daily_sales_by_category(orders, products, categories, already_distinct=True)
    return stored.union(sold).groupBy("date", "category_id", "category_name").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("units_sold").alias("units_sold"),
        F.sum("transaction_count").alias("transaction_count"))


def _merged_days(stored: DataFrame, orders: DataFrame, visits: DataFrame) -> DataFrame:
    sold = F.col("status") == COMPLETED
    ordered = orders.groupBy("date").agg(
        F.lit(0).cast("long").alias("sessions"), F.count("*").alias("orders"), F.count_if(sold).alias("sales"),
        F.coalesce(F.sum(F.when(sold, F.col("total"))), F.lit(0)).cast(MONEY).alias("revenue"))
    none = F.lit(0).cast("long")
    visited = visits.groupBy("date").agg(F.count("*").alias("sessions")).select(
        "date", "sessions", none.alias("orders"), none.alias("sales"), F.lit(0).cast(MONEY).alias("revenue"))
    return stored.union(ordered).union(visited).groupBy("date").agg(
        *(F.sum(c).alias(c) for c in ("sessions", "orders", "sales")), F.sum("revenue").cast(MONEY).alias("revenue"))


def take_in_audience(sessions: DataFrame, transactions: DataFrame, target: str) -> DataFrame:
    """Add sessions and orders to the stored daily summaries; returns all summaries.  Earlier rows aren't read again."""
    spark = sessions.sparkSession
    new = audience.daily_audience(sessions, transactions)
    if storage.current_version(spark, target):
        new = audience.merged(storage.read_current(spark, target, schema=audience.SUMMARY).union(new))
    files.replace_table(new, target)
    return storage.read_current(spark, target, schema=audience.SUMMARY)
