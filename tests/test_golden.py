"""Hand-worked answers on the small made-up shop of ``tests.golden``."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.functions.columns import short_name
from shoplens.operators import inventory, revenue as R
from shoplens.plans import affinity, clickstream, core, customers, revenue, sales
from tests import golden


@pytest.fixture(scope="module")
def root(spark):
    return golden.write_tables(spark)


def as_dict(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_null_referrer_reads_direct(spark, root):
    got = as_dict(core.clean_sessions(spark, root), "session_id", "referrer")
    assert got == {"s1": ("email",), "s2": ("social",), "s3": ("direct",)}


def test_discount_percentage(spark, root):
    docs = core.transaction_documents(spark, root)
    row = docs.filter("transaction_id = 't1'").select("financials.*").first()
    assert row["discount_percentage"] == 10.0 and row["tax"] == Decimal("0.00")
    assert docs.filter("transaction_id = 't1'").select(F.size("items")).first()[0] == 2


def test_product_documents_category_and_subcategory(spark, root):
    df = core.product_documents(spark, root).select(
        "product_id", "category.name", "category.subcategory.name", "category.subcategory.profit_margin")
    got = {r[0]: (r[1], r[2], r[3]) for r in df.collect()}
    assert got == {"p0": ("Tools", "Hand", 0.25), "p1": ("Tools", "Unknown", 0.0),
                   "p2": ("Books", "Unknown", 0.0), "p3": ("Unknown", "Unknown", 0.0)}


def test_unknown_product_lines_stay_null(spark, root):
    row = core.enrich_line_items(spark, root).filter("transaction_id = 't6'").first()
    assert row["product_name"] is None and row["category_name"] is None and row["profit_margin"] is None


def test_lifetime_summary(spark, root):
    got = as_dict(customers.user_lifetime_summary(spark, root), "user_id", "total_spent", "transaction_count")
    assert got == {"u0": (Decimal("83.00"), 2), "u1": (Decimal("10.00"), 1), "u2": (Decimal("100.00"), 1),
                   "u3": (Decimal("40.00"), 1), "u4": (Decimal("5.00"), 1)}


def test_thresholds_follow_rank_rule(spark, root):
    r = customers.segmentation_thresholds(spark, root).first()
    assert (r["spend_p80"], r["spend_p40"], r["count_p80"], r["count_p40"]) == (
        Decimal("100.00"), Decimal("40.00"), 2, 1)


def test_tags_and_segments(spark, root):
    got = as_dict(customers.segmentation_tags(spark, root), "user_id", "value_tag", "frequency_tag")
    assert got == {"u0": ("medium_value", "frequent_buyer"), "u1": ("low_value", "regular_buyer"),
                   "u2": ("high_value", "regular_buyer"), "u3": ("medium_value", "regular_buyer"),
                   "u4": ("low_value", "regular_buyer")}
    seg = as_dict(customers.segment_summary(spark, root), "tag", "user_count", "avg_spend")
    assert seg == {"regular_buyer": (4, 38.75), "low_value": (2, 7.5), "medium_value": (2, 61.5),
                   "frequent_buyer": (1, 83.0), "high_value": (1, 100.0)}
    docs = as_dict(customers.user_documents(spark, root), "user_id", "transaction_count", "segmentation_tags")
    assert docs["u5"] == (0, [])


def test_daily_sales(spark, root):
    df = sales.daily_sales_by_category(spark, root)
    got = {(str(r["date"]), r["category_name"]): (r["revenue"], r["units_sold"], r["transaction_count"])
           for r in df.collect()}
    assert got == {
        ("2024-01-01", "Tools"): (Decimal("70.00"), 3, 1), ("2024-01-02", "Books"): (Decimal("20.00"), 1, 1),
        ("2024-01-02", "Tools"): (Decimal("10.00"), 1, 1), ("2024-01-20", "Tools"): (Decimal("100.00"), 2, 1),
        ("2024-01-21", "Books"): (Decimal("40.00"), 2, 1), ("2024-01-22", None): (Decimal("5.00"), 1, 1),
    }


def test_trend_uses_rows_not_days(spark, root):
    df = sales.category_revenue_trend(spark, root)
    got = {(str(r["date"]), r["category_name"]): r["rolling_mean"] for r in df.collect()}
    assert [got[(d, "Tools")] for d in ("2024-01-01", "2024-01-02", "2024-01-20", "2024-01-21")] == [70, 40, 60, 60]
    assert [got[(d, "Books")] for d in ("2024-01-01", "2024-01-02", "2024-01-20", "2024-01-21")] == [None, 20, 20, 30]


def test_product_daily_metrics(spark, root):
    df = clickstream.product_daily_metrics(spark, root)
    got = {(str(r["date"]), r["product_id"]): (r["views"], r["carts"], r["purchases"], r["conversion_rate"])
           for r in df.collect()}
    assert got == {("2024-01-01", "p0"): (3, 1, 2, 66.67), ("2024-01-01", "p1"): (2, 1, 1, 50.0),
                   ("2024-01-01", "p2"): (1, 1, 0, 0.0), ("2024-01-02", "p3"): (1, 0, 0, 0.0)}


def test_affinity(spark, root):
    got = {(r[0], r[1]): r[2] for r in affinity.product_cooccurrence(spark, root).collect()}
    assert got == {("p0", "p1"): 2, ("p0", "p2"): 1, ("p1", "p2"): 1}
    b = affinity.affinity_baseline(spark, root).first()
    assert (b[0], b[1], b[2], b[4]) == (3, 4, 3, 2)
    assert b[3] == pytest.approx(4 / 3)


def test_state_revenue_and_spread(spark, root):
    assert revenue.state_revenue(spark, root).count() == 0
    rows = revenue.state_revenue(spark, root, floor=0)
    got = as_dict(rows, "state", "total_users", "total_revenue", "avg_order_value")
    assert got == {"CA": (1, Decimal("100.00"), Decimal("100.00")), "NY": (2, Decimal("93.00"), Decimal("31.00")),
                   "GU": (1, Decimal("40.00"), Decimal("40.00")), "ZZ": (1, Decimal("5.00"), Decimal("5.00"))}
    assert R.revenue_spread(R.top_states(rows)).first()["revenue_spread_pct"] == pytest.approx(1900.0)


def test_funnel(spark, root):
    r = affinity.integrated_funnel(spark, root).first()
    assert tuple(r) == (3, 2, 6, 66.67, 300.0, 200.0)


def test_purchase_journey(spark, root):
    df = clickstream.purchase_journey(spark, root).orderBy("step")
    rows = df.collect()
    assert {r["transaction_id"] for r in rows} == {"t1"}
    assert rows[0]["total"] == Decimal("63.00") and rows[0]["items_purchased"] == 2
    assert [r["context"] for r in rows] == ["-", "product=p1", "product=p0", "cart=[p0 x2, p1 x1]",
                                            "cart=[p0 x2, p1 x1]"]


def test_row_key_is_reversed_millis(spark, root):
    cells = clickstream.sessions_to_cells(spark, root).filter("session_id = 's1'")
    assert {r[0] for r in cells.select("row_key").collect()} == {"u0|9223370332751575807"}


def test_short_names(spark):
    df = spark.createDataFrame([("Cordless Drill With Spare Battery",), ("Hammer",)], "n string")
    assert [r[0] for r in df.select(short_name("n")).collect()] == ["Cordless Drill With Sp...", "Hammer"]


def test_stock_ledger_fold(spark):
    products = spark.createDataFrame([("p", 5)], "product_id string, current_stock int")
    ts = dt.datetime(2024, 1, 1)
    orders = spark.createDataFrame(
        [(f"t{i}", ts + dt.timedelta(hours=i), [("p", q, None, None)]) for i, q in enumerate([3, 3, 2])],
        "transaction_id string, timestamp timestamp, "
        "items array<struct<product_id:string,quantity:int,unit_price:decimal(18,2),subtotal:decimal(18,2)>>")
    got = [(r["accepted"], r["stock_after"]) for r in
           inventory.stock_ledger(orders, products).orderBy("transaction_id").collect()]
    assert got == [(True, 2), (False, 2), (True, 0)]
