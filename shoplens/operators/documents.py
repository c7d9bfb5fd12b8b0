"""Denormalised product, order and user documents.

Lookups that the original loader did with in-memory dictionaries are joins
here: the fixed 25-row category table is broadcast, the product table is
joined by Spark's own choice (AQE turns it into a broadcast at run time when
it is small, and splits skewed popular-product partitions otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY, pct
from shoplens.functions.frames import distinct_by
from shoplens.operators.cleaning import distinct_orders

UNKNOWN = "Unknown"

SESSION_CONTEXT_TYPE = "struct<device_type:string,referrer:string,duration_seconds:int>"


def product_documents(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with their category and subcategory embedded.

    category.name is 'Unknown' when the id is not a known category.  The
    subcategory is the first entry, in stored order, of the product's own
    category with an equal id; otherwise name 'Unknown' and margin 0.
    """
    cats = categories.select(
        F.col("category_id").alias("_cid"), F.col("name").alias("_cname"), F.col("subcategories").alias("_subs")
    )
    p = products.join(F.broadcast(cats), products["category_id"] == cats["_cid"], "left")
    match = F.get(F.filter(F.col("_subs"), lambda s: s["subcategory_id"] == F.col("subcategory_id")), 0)
    found = match.isNotNull()
    category = F.struct(
        F.col("category_id").alias("id"),
        F.when(F.col("_cid").isNotNull(), F.col("_cname")).otherwise(F.lit(UNKNOWN)).alias("name"),
        F.struct(
            F.col("subcategory_id").alias("id"),
            F.when(found, match["name"]).otherwise(F.lit(UNKNOWN)).alias("name"),
            F.when(found, match["profit_margin"]).otherwise(F.lit(0.0)).alias("profit_margin"),
        ).alias("subcategory"),
    )
    return p.select(
        "product_id", "name", "base_price", "current_stock", "is_active", category.alias("category"),
        "price_history", "creation_date",
    )


def product_lookup(product_docs: DataFrame) -> DataFrame:
    """The four fields an order line borrows from its product document."""
    return product_docs.select(
        "product_id",
        F.col("name").alias("product_name"),
        F.col("category.id").alias("category_id"),
        F.col("category.name").alias("category_name"),
        F.col("category.subcategory.profit_margin").alias("profit_margin"),
    )


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per item line with its 1-based line_no; empty or null lists give none."""
    return orders.select(
        "transaction_id", F.posexplode("items").alias("_pos", "_item")
    ).select(
        "transaction_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("_item.product_id").alias("product_id"),
        F.col("_item.quantity").alias("quantity"),
        F.col("_item.unit_price").alias("unit_price"),
        F.col("_item.subtotal").alias("subtotal"),
    )


def enrich_line_items(transactions: DataFrame, product_docs: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Order lines (all statuses) with product name, category and margin; misses stay null."""
    orders = transactions.select("transaction_id", "items")
    if not already_distinct:
        orders = distinct_orders(orders)
    lines = order_lines(orders)
    return lines.join(product_lookup(product_docs), "product_id", "left").select(
        "transaction_id", "line_no", "product_id", "quantity", "unit_price", "subtotal",
        "product_name", "category_id", "category_name", "profit_margin",
    )


ORDER_COLUMNS = ("transaction_id", "session_id", "user_id", "timestamp", "subtotal", "discount", "total",
                 "payment_method", "status")
ITEM_FIELDS = ("product_id", "quantity", "unit_price", "subtotal", "product_name", "category_id", "category_name",
               "profit_margin")


def transaction_documents(transactions: DataFrame, product_docs: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Order documents: enriched item lines in stored order, nested financials.

    Lines are exploded with their position (keeping orders without lines),
    enriched, and re-nested in a single aggregation keyed by the order's own
    columns -- functionally dependent on transaction_id once orders are
    distinct -- so the order needs no second shuffle or join to get its
    columns back.  Sorting (position, line) structs restores stored order;
    an empty list stays empty.  ``already_distinct`` skips the
    de-duplication for an order table stored one row per order.
    """
    orders = transactions if already_distinct else distinct_orders(transactions)
    exploded = orders.select(*ORDER_COLUMNS, F.posexplode_outer("items").alias("_pos", "_it"))
    look = product_lookup(product_docs).withColumnRenamed("product_id", "_pid")
    lines = exploded.join(look, F.col("_it.product_id") == F.col("_pid"), "left")
    item = F.struct(
        F.col("_it.product_id").alias("product_id"), F.col("_it.quantity").alias("quantity"),
        F.col("_it.unit_price").alias("unit_price"), F.col("_it.subtotal").alias("subtotal"),
        "product_name", "category_id", "category_name", "profit_margin",
    )
    line = F.when(F.col("_pos").isNotNull(), F.struct(F.col("_pos").alias("pos"), item.alias("item")))
    nested = lines.groupBy(*ORDER_COLUMNS).agg(F.array_sort(F.collect_list(line)).alias("_lines"))
    financials = F.struct(
        F.col("subtotal"), F.col("discount"),
        pct("discount", "subtotal").alias("discount_percentage"),
        F.lit(0).cast(MONEY).alias("tax"),
        F.col("total"),
    )
    return nested.select(
        "transaction_id", "session_id", "user_id", "timestamp",
        F.transform("_lines", lambda e: e["item"]).alias("items"),
        financials.alias("financials"), "payment_method", "status",
        F.lit(None).cast(SESSION_CONTEXT_TYPE).alias("session_context"),
    )


def transaction_session_context(transactions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Orders with device, referrer (null read as 'direct') and duration of their session."""
    orders = distinct_orders(transactions.select("transaction_id", "session_id"))
    s = distinct_by(
        sessions.select(
            F.col("session_id").alias("_sid"),
            F.struct(
                F.col("device_profile.type").alias("device_type"),
                F.coalesce(F.col("referrer"), F.lit("direct")).alias("referrer"),
                F.col("duration_seconds").alias("duration_seconds"),
            ).alias("session_context"),
        ),
        "_sid",
    )
    placed = orders.where("session_id is not null")
    found = placed.join(s, placed["session_id"] == s["_sid"], "left").select("transaction_id", "session_id", "session_context")
    context_type = found.schema["session_context"].dataType
    # Orders without a session, a large share, would all meet in one partition of the join.
    return found.unionByName(orders.where("session_id is null").withColumn("session_context", F.lit(None).cast(context_type)))


def current_prices(products: DataFrame) -> DataFrame:
    """Latest price and first date of each price history, checked against base_price.

    Entries with a null price or date are ignored.  Latest means the greatest
    date, and among equal dates the later stored entry.
    """
    kept = F.filter(
        F.transform("price_history", lambda e, i: F.struct(e["date"].alias("d"), i.alias("i"), e["price"].alias("p"))),
        lambda e: e["d"].isNotNull() & e["p"].isNotNull(),
    )
    p = products.select("product_id", "base_price", F.coalesce(kept, F.array().cast("array<struct<d:timestamp,i:int,p:decimal(18,2)>>")).alias("_h"))
    latest = F.array_max("_h")
    return p.select(
        "product_id",
        F.size("_h").cast("int").alias("price_points"),
        latest["p"].alias("latest_price"),
        F.array_min(F.transform("_h", lambda e: e["d"])).alias("first_date"),
        "base_price",
        (latest["p"] == F.col("base_price")).alias("matches_base"),
    )


def available_products(products: DataFrame) -> DataFrame:
    """Products that can be shown and sold: active and in stock."""
    return products.filter(F.col("is_active") & (F.col("current_stock") > 0)).select(
        "product_id", "name", "category_id", "base_price", "current_stock"
    )
