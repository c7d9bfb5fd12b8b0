"""A small hand-made shop (made up for the tests) whose answers are worked out
by hand: two categories, four products (one in an unknown category), six users,
three sessions and seven orders (one shipped, one for an unknown product)."""

from __future__ import annotations

import json
import os
import tempfile

from shoplens.sources.schemas import DDL

CATEGORIES = [
    {"category_id": "c0", "name": "Tools", "subcategories": [{"subcategory_id": "c0a", "name": "Hand", "profit_margin": 0.25}]},
    {"category_id": "c1", "name": "Books", "subcategories": [{"subcategory_id": "c1a", "name": "Fiction", "profit_margin": 0.1}]},
]

PRODUCTS = [
    {"product_id": "p0", "name": "Hammer", "category_id": "c0", "subcategory_id": "c0a", "base_price": 10,
     "current_stock": 5, "is_active": True},
    {"product_id": "p1", "name": "Cordless Drill With Spare Battery", "category_id": "c0", "base_price": 50,
     "current_stock": 0, "is_active": True,
     "price_history": [{"price": 55, "date": "2023-09-01T00:00:00Z"}, {"price": 50, "date": "2023-11-01T00:00:00Z"}],
     "creation_date": "2023-09-01T00:00:00Z"},
    {"product_id": "p2", "name": "Novel", "category_id": "c1", "base_price": 20, "current_stock": 9, "is_active": False},
    {"product_id": "p3", "name": "Orphan", "category_id": "c9", "base_price": 5, "current_stock": 1, "is_active": True},
]

USERS = [
    {"user_id": "u0", "geo_data": {"state": "NY"}}, {"user_id": "u1", "geo_data": {"state": "NY"}},
    {"user_id": "u2", "geo_data": {"state": "CA"}}, {"user_id": "u3", "geo_data": {"state": "GU"}},
    {"user_id": "u4", "geo_data": {"state": "ZZ"}}, {"user_id": "u5", "geo_data": {"state": "CA"}},
]


def _order(tid, uid, ts, status, items, discount=0, session=None):
    sub = sum(i["subtotal"] for i in items)
    return {"transaction_id": tid, "session_id": session, "user_id": uid, "timestamp": ts, "status": status,
            "subtotal": sub, "discount": discount, "total": sub - discount, "items": items, "payment_method": "card"}


def _item(pid, q, price):
    return {"product_id": pid, "quantity": q, "unit_price": price, "subtotal": q * price}


TRANSACTIONS = [
    _order("t1", "u0", "2024-01-01T10:05:00Z", "completed", [_item("p0", 2, 10), _item("p1", 1, 50)], 7, "s1"),
    _order("t2", "u0", "2024-01-02T08:00:00Z", "completed", [_item("p2", 1, 20)]),
    _order("t3", "u1", "2024-01-02T09:00:00Z", "completed", [_item("p0", 1, 10)]),
    _order("t4", "u2", "2024-01-20T09:00:00Z", "completed", [_item("p1", 2, 50)]),
    _order("t5", "u3", "2024-01-21T09:00:00Z", "completed", [_item("p2", 2, 20)]),
    _order("t6", "u4", "2024-01-22T09:00:00Z", "completed", [_item("p9", 1, 5)]),
    _order("t7", "u5", "2024-01-22T10:00:00Z", "shipped", [_item("p0", 1, 10)]),
]


def _pv(ts, page, product=None, category=None, duration=None):
    return {"timestamp": ts, "page_type": page, "product_id": product, "category_id": category,
            "view_duration": duration}


SESSIONS = [
    {"session_id": "s1", "user_id": "u0", "start_time": "2024-01-01T10:00:00Z", "end_time": "2024-01-01T10:05:00Z",
     "duration_seconds": 300, "conversion_status": "converted", "referrer": "email", "viewed_products": ["p1", "p0"],
     "cart_contents": {"p0": {"quantity": 2, "price": 10}, "p1": {"quantity": 1, "price": 50}},
     "page_views": [_pv("2024-01-01T10:00:00Z", "home", duration=30),
                    _pv("2024-01-01T10:00:30Z", "product_detail", "p1", "c0", 0),
                    _pv("2024-01-01T10:00:30Z", "product_detail", "p0", "c0", 90),
                    _pv("2024-01-01T10:02:00Z", "cart", duration=60),
                    _pv("2024-01-01T10:03:00Z", "checkout", duration=120)]},
    {"session_id": "s2", "user_id": "u1", "start_time": "2024-01-01T23:58:00Z", "end_time": "2024-01-02T00:04:00Z",
     "duration_seconds": 360, "conversion_status": "abandoned", "referrer": "social",
     "viewed_products": ["p0", "p1", "p2"], "cart_contents": {"p2": {"quantity": 1, "price": 20}},
     "page_views": [_pv("2024-01-01T23:58:00Z", "search", duration=60),
                    _pv("2024-01-01T23:59:00Z", "product_detail", "p0", "c0", 120),
                    _pv("2024-01-02T00:01:00Z", "product_detail", "p1", "c0", 60),
                    _pv("2024-01-02T00:02:00Z", "product_detail", "p2", "c1", 60),
                    _pv("2024-01-02T00:03:00Z", "product_detail", "p0", "c0", 60)]},
    {"session_id": "s3", "user_id": "u2", "start_time": "2024-01-02T09:00:00Z", "end_time": "2024-01-02T09:02:00Z",
     "duration_seconds": 120, "conversion_status": "browsed", "referrer": None, "viewed_products": ["p3"],
     "cart_contents": {},
     "page_views": [_pv("2024-01-02T09:00:00Z", "category_listing", category="c1", duration=60),
                    _pv("2024-01-02T09:01:00Z", "product_detail", "p3", duration=60)]},
]

PAGE_EVENTS: list[dict] = []
STOCK_REQUESTS: list[dict] = []
TEXT_EDITS: list[dict] = []

TABLES = {
    "shop_categories": CATEGORIES, "shop_products": PRODUCTS, "shop_users": USERS,
    "shop_transactions": TRANSACTIONS, "web_sessions": SESSIONS, "page_events": PAGE_EVENTS,
    "stock_requests": STOCK_REQUESTS, "text_edits": TEXT_EDITS,
}


def write_tables(spark, tables: dict[str, list[dict]] | None = None) -> str:
    """Write the tables as Parquet datasets into a fresh folder and return it."""
    root = tempfile.mkdtemp(prefix="shoplens-golden-")
    for name, rows in (tables or TABLES).items():
        src = os.path.join(root, f"src-{name}.jsonl")
        with open(src, "w") as f:
            for r in rows:
                f.write(json.dumps(r) + "\n")
        spark.read.schema(DDL[name]).json(src).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
