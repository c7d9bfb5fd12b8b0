"""Edge inputs: empty tables, and a made-up shop with null ids, an empty item
list, a zero subtotal, a repeated viewed product and two sessions sharing a
user and start time."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from shoplens.plans import affinity, clickstream, core, customers, inventory, revenue, reviews, sales, tracker
from tests import golden

PLAN_MODULES = [affinity, clickstream, core, customers, inventory, revenue, reviews, sales, tracker]


def plan_functions():
    for m in PLAN_MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ == m.__name__ and not name.startswith("_"):
                yield f"{m.__name__.rsplit('.', 1)[-1]}.{name}", fn


@pytest.fixture(scope="module")
def empty_root(spark):
    return golden.write_tables(spark, {name: [] for name in golden.TABLES})


@pytest.mark.parametrize("name,fn", list(plan_functions()), ids=[n for n, _ in plan_functions()])
def test_every_plan_runs_on_empty_tables(spark, empty_root, name, fn):
    rows = fn(spark, empty_root).collect()
    one_row = {"customers.segmentation_thresholds", "customers.approx_segmentation_thresholds",
               "affinity.affinity_baseline", "sales.dataset_totals"}
    if name in one_row:
        assert len(rows) == 1
    elif name.endswith("_funnel") or name == "affinity.integrated_funnel":
        assert rows == []
    else:
        assert rows == [] or name == "sales.category_revenue_pivot"


def test_empty_aggregates_are_zero(spark, empty_root):
    t = customers.segmentation_thresholds(spark, empty_root).first()
    assert tuple(t) == (0, 0, 0, 0)
    b = affinity.affinity_baseline(spark, empty_root).first()
    assert tuple(b) == (0, 0, 0, 0.0, 0)


@pytest.fixture(scope="module")
def odd_root(spark):
    tables = {k: list(v) for k, v in golden.TABLES.items()}
    tables["shop_transactions"] = tables["shop_transactions"] + [
        {"transaction_id": "t8", "user_id": None, "timestamp": "2024-01-03T00:00:00Z", "status": "completed",
         "subtotal": 0, "discount": 0, "total": 0, "items": [], "payment_method": "card"},
        {"transaction_id": "t9", "user_id": "u1", "timestamp": None, "status": "completed",
         "subtotal": 0, "discount": 0, "total": 0, "items": [], "payment_method": "card"},
    ]
    twin = dict(tables["web_sessions"][2], session_id="s4", viewed_products=["p3", "p3", "p0", None])
    tables["web_sessions"] = tables["web_sessions"] + [twin, dict(tables["web_sessions"][0])]
    return golden.write_tables(spark, tables)


def test_orders_without_items_or_ids(spark, odd_root):
    docs = {r["transaction_id"]: r for r in core.transaction_documents(spark, odd_root).collect()}
    assert docs["t8"]["items"] == [] and docs["t8"]["financials"]["discount_percentage"] == 0.0
    assert "t8" not in {r[0] for r in core.clean_transactions(spark, odd_root).collect()}
    summary = {r["user_id"]: r for r in customers.user_lifetime_summary(spark, odd_root).collect()}
    assert summary["u1"]["transaction_count"] == 2 and summary["u1"]["first_purchase"] is not None
    assert None not in summary
    daily = {(r["date"], r["category_name"]) for r in sales.daily_sales_by_category(spark, odd_root).collect()}
    assert all(d is not None for d, _ in daily)


def test_repeated_products_and_shared_row_keys(spark, odd_root):
    pairs = {(r[0], r[1]): r[2] for r in affinity.product_cooccurrence(spark, odd_root).collect()}
    assert pairs[("p0", "p3")] == 1
    assert core.clean_sessions(spark, odd_root).count() == 4
    cells = clickstream.sessions_to_cells(spark, odd_root)
    keys = {r[0] for r in cells.filter("session_id in ('s3', 's4')").select("row_key").distinct().collect()}
    assert len(keys) == 1
    merged = clickstream.upsert_cells(spark, odd_root).filter(F.col("qualifier") == "session_id")
    assert {r["value"] for r in merged.collect() if r["row_key"] in keys} == {"s4"}
