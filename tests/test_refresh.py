"""The delivery store ends in the same place however the deliveries are cut, repeated or broken off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import customers, sales
from shoplens.plans.refresh import DeliveryStore
from shoplens.session import new_run_dir
from shoplens.sources import storage
from shoplens.sources import tables as T
from tests.conftest import assert_same_rows


def take_in(store, root, name, part):
    """A delivery of the orders and sessions whose id falls into ``part``."""
    spark = store.spark
    orders, sessions = T.transactions(spark, root), T.sessions(spark, root)
    store.take_in(name, orders.where(part("transaction_id")), sessions.where(part("session_id")),
                  T.products(spark, root), T.categories(spark, root))


def third(n):
    return lambda key: F.pmod(F.xxhash64(key), F.lit(3)) == n


@pytest.fixture(scope="module")
def whole(spark, odd):
    store = DeliveryStore(spark, new_run_dir(spark, "whole_store"))
    take_in(store, odd, "all", lambda key: F.lit(True))
    return store


def test_repeated_and_stopped_deliveries_change_nothing(spark, odd, whole, monkeypatch):
    store = DeliveryStore(spark, new_run_dir(spark, "store"))
    take_in(store, odd, "first", third(0))
    take_in(store, odd, "first", third(0))
    write = DeliveryStore._write

    def stop_at_days(self, rows, table, partition_by=None):
        if table == "days":
            raise KeyboardInterrupt
        return write(self, rows, table, partition_by)

    monkeypatch.setattr(DeliveryStore, "_write", stop_at_days)
    with pytest.raises(KeyboardInterrupt):
        take_in(store, odd, "second", third(1))
    monkeypatch.undo()
    take_in(store, odd, "second", third(1))
    take_in(store, odd, "second under another name", third(1))
    take_in(store, odd, "last", third(2))
    for table in ("users", "categories", "days"):
        assert_same_rows(store.table(table).collect(), whole.table(table).collect())
    assert_same_rows(store.daily_business().collect(), whole.daily_business().collect())


def test_stored_tables_equal_those_of_a_full_load(spark, odd, whole):
    orders = T.transactions(spark, odd)
    placed = orders.where("timestamp IS NOT NULL")
    summary = customers.user_lifetime_summary(placed).select("user_id", "transaction_count", "total_spent")
    assert_same_rows(whole.table("users").select("user_id", "sales", "revenue").collect(), summary.collect())
    daily = sales.daily_sales_by_category(placed, T.products(spark, odd), T.categories(spark, odd))
    assert_same_rows(whole.table("categories").collect(), daily.collect())
    aside = storage.read_current(spark, f"{whole.target}/unplaced")
    assert aside.count() == orders.where("timestamp IS NULL").select("transaction_id").distinct().count()


def test_a_delivery_reads_only_the_days_it_touches(spark, sf001):
    store = DeliveryStore(spark, new_run_dir(spark, "days_store"))
    take_in(store, sf001, "all", lambda key: F.lit(True))
    day = T.transactions(spark, sf001).where("timestamp >= '2026-08-01' AND timestamp < '2026-08-02'").selectExpr(
        "transaction_id", "date'2026-08-01' AS date")
    fresh = store._new(day, "transaction_id", "orders", store.log())
    assert fresh.isEmpty()
    plan = fresh._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_an_empty_store_has_no_days(spark):
    assert DeliveryStore(spark, new_run_dir(spark, "empty_store")).daily_business().count() == 0
