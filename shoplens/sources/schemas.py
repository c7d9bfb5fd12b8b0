"""Declared schemas of the shop's raw tables.

Raw JSON is always read with these schemas: inference would turn the cart map
into a struct with one field per product and scan every file twice.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

CATEGORIES_DDL = (
    "category_id string, name string, "
    "subcategories array<struct<subcategory_id:string, name:string, profit_margin:double>>"
)

PRODUCTS_DDL = (
    "product_id string, name string, category_id string, subcategory_id string, "
    "base_price decimal(18,2), current_stock int, is_active boolean, "
    "price_history array<struct<price:decimal(18,2), date:timestamp>>, creation_date timestamp"
)

USERS_DDL = (
    "user_id string, geo_data struct<city:string, state:string, country:string>, "
    "registration_date timestamp, last_active timestamp"
)

SESSIONS_DDL = (
    "session_id string, user_id string, start_time timestamp, end_time timestamp, duration_seconds int, "
    "geo_data struct<city:string, state:string, country:string, ip_address:string>, "
    "device_profile struct<type:string, os:string, browser:string>, "
    "viewed_products array<string>, "
    "page_views array<struct<timestamp:timestamp, page_type:string, product_id:string, "
    "category_id:string, view_duration:int>>, "
    "cart_contents map<string, struct<quantity:int, price:decimal(18,2)>>, "
    "conversion_status string, referrer string"
)

TRANSACTIONS_DDL = (
    "transaction_id string, session_id string, user_id string, timestamp timestamp, "
    "items array<struct<product_id:string, quantity:int, unit_price:decimal(18,2), subtotal:decimal(18,2)>>, "
    "subtotal decimal(18,2), discount decimal(18,2), total decimal(18,2), "
    "payment_method string, status string"
)

PAGE_EVENTS_DDL = (
    "event_id bigint, session_key string, user_id string, event_time timestamp, received_at timestamp, "
    "event_type string, page_type string, product_id string, category_id string, quantity int, "
    "price decimal(18,2), device_type string, referrer string"
)

STOCK_REQUESTS_DDL = "request_id bigint, product_id string, requested_at timestamp, quantity int"

TEXT_EDITS_DDL = "edit_id bigint, doc_id bigint, edited_at timestamp, position int, removed int, inserted string"

DDL = {
    "shop_categories": CATEGORIES_DDL,
    "shop_products": PRODUCTS_DDL,
    "shop_users": USERS_DDL,
    "web_sessions": SESSIONS_DDL,
    "shop_transactions": TRANSACTIONS_DDL,
    "page_events": PAGE_EVENTS_DDL,
    "stock_requests": STOCK_REQUESTS_DDL,
    "text_edits": TEXT_EDITS_DDL,
}

# First column of each table: its natural key.
KEYS = {
    "shop_categories": "category_id",
    "shop_products": "product_id",
    "shop_users": "user_id",
    "web_sessions": "session_id",
    "shop_transactions": "transaction_id",
    "page_events": "event_id",
    "stock_requests": "request_id",
    "text_edits": "edit_id",
}


def schema(name: str) -> StructType:
    return StructType.fromDDL(DDL[name])
