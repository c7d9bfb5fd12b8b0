"""Cleaning, lookups, documents and simple order filters over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cleaning, documents
from shoplens.sources import tables as T


def clean_sessions(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_sessions(T.sessions(spark, root))


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_transactions(T.transactions(spark, root))


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_users(T.users(spark, root))


def sessions_with_cart(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.sessions_with_cart(T.sessions(spark, root))


def session_device_profile(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.session_device_profile(T.sessions(spark, root))


def completed_transactions(spark: SparkSession, root: str, status: str = cleaning.COMPLETED) -> DataFrame:
    return cleaning.completed_transactions(T.transactions(spark, root), status)


def user_transactions(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.user_transactions(T.transactions(spark, root), T.users(spark, root))


def lookup_user_transactions(spark: SparkSession, root: str, user_id: str = "user_000000007") -> DataFrame:
    return cleaning.lookup_user_transactions(T.transactions(spark, root), user_id)


def sample_transaction(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.sample_transaction(T.transactions(spark, root))


def product_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents.product_documents(T.products(spark, root), T.categories(spark, root))


def enrich_line_items(spark: SparkSession, root: str) -> DataFrame:
    return documents.enrich_line_items(T.transactions(spark, root), product_documents(spark, root))


def transaction_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents.transaction_documents(T.transactions(spark, root), product_documents(spark, root))


def transaction_session_context(spark: SparkSession, root: str) -> DataFrame:
    return documents.transaction_session_context(T.transactions(spark, root), T.sessions(spark, root))


def current_prices(spark: SparkSession, root: str) -> DataFrame:
    return documents.current_prices(T.products(spark, root))


def available_products(spark: SparkSession, root: str) -> DataFrame:
    return documents.available_products(T.products(spark, root))


CLEAN_SESSIONS_SQL = """
SELECT DISTINCT ON (session_id) session_id, user_id, start_time, end_time, duration_seconds,
       coalesce(referrer, 'direct') AS referrer, conversion_status,
       device_profile.type AS device_type, geo_data.state AS state
FROM web_sessions
"""

CLEAN_TRANSACTIONS_SQL = """
SELECT DISTINCT transaction_id, session_id, user_id, "timestamp", subtotal, discount, total, payment_method, status
FROM shop_transactions WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL
"""

CLEAN_USERS_SQL = """
SELECT user_id, geo_data.state AS state, geo_data.city AS city, geo_data.country AS country,
       registration_date, last_active
FROM shop_users
"""

SESSIONS_WITH_CART_SQL = """
SELECT DISTINCT session_id, coalesce(cardinality(cart_contents), 0) > 0 AS has_cart FROM web_sessions
"""

SESSION_DEVICE_PROFILE_SQL = """
SELECT DISTINCT session_id, device_profile.type AS type, device_profile.os AS os, device_profile.browser AS browser
FROM web_sessions
"""

COMPLETED_TRANSACTIONS_SQL = """
SELECT DISTINCT transaction_id, user_id, session_id, "timestamp", total
FROM shop_transactions WHERE status = 'completed'
"""

USER_TRANSACTIONS_SQL = """
SELECT DISTINCT t.transaction_id, t.user_id, t.status, t.total, t."timestamp",
       u.geo_data.state AS state, u.geo_data.city AS city, u.geo_data.country AS country
FROM shop_transactions t JOIN shop_users u ON t.user_id = u.user_id
"""

LOOKUP_USER_TRANSACTIONS_SQL = """
SELECT DISTINCT transaction_id, session_id, "timestamp", status, total
FROM shop_transactions WHERE user_id = 'user_000000007'
"""

SAMPLE_TRANSACTION_SQL = """
SELECT transaction_id, user_id, session_id FROM shop_transactions
WHERE status = 'completed' AND transaction_id IS NOT NULL ORDER BY transaction_id LIMIT 1
"""

AVAILABLE_PRODUCTS_SQL = """
SELECT product_id, name, category_id, base_price, current_stock FROM shop_products
WHERE is_active AND current_stock > 0
"""

ENRICH_LINE_ITEMS_SQL = """
WITH o AS (SELECT DISTINCT ON (transaction_id) transaction_id, items FROM shop_transactions),
lines AS (
  SELECT transaction_id, CAST(generate_subscripts(items, 1) AS INTEGER) AS line_no, unnest(items) AS it FROM o
),
subs AS (
  SELECT p.product_id, p.name AS product_name, p.category_id,
         CASE WHEN c.category_id IS NULL THEN 'Unknown' ELSE c.name END AS category_name,
         coalesce((SELECT s.profit_margin FROM unnest(c.subcategories) AS x(s)
                   WHERE s.subcategory_id = p.subcategory_id LIMIT 1), 0.0) AS profit_margin
  FROM shop_products p LEFT JOIN shop_categories c ON p.category_id = c.category_id
)
SELECT l.transaction_id, l.line_no, l.it.product_id AS product_id, l.it.quantity AS quantity,
       l.it.unit_price AS unit_price, l.it.subtotal AS subtotal,
       s.product_name, s.category_id, s.category_name, s.profit_margin
FROM lines l LEFT JOIN subs s ON l.it.product_id = s.product_id
"""

CURRENT_PRICES_SQL = """
WITH h AS (
  SELECT p.product_id, p.base_price, x.e, x.i
  FROM shop_products p, LATERAL (SELECT unnest(p.price_history) AS e, generate_subscripts(p.price_history, 1) AS i) x
),
k AS (SELECT * FROM h WHERE e.price IS NOT NULL AND e.date IS NOT NULL),
agg AS (
  SELECT product_id, count(*) AS n, arg_max(e.price, (e.date, i)) AS latest_price, min(e.date) AS first_date
  FROM k GROUP BY product_id
)
SELECT p.product_id, CAST(coalesce(a.n, 0) AS INTEGER) AS price_points, a.latest_price, a.first_date, p.base_price,
       a.latest_price = p.base_price AS matches_base
FROM shop_products p LEFT JOIN agg a USING (product_id)
"""

TRANSACTION_DOCUMENTS_SQL = """
WITH o AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions),
subs AS (
  SELECT p.product_id, p.name AS product_name, p.category_id,
         CASE WHEN c.category_id IS NULL THEN 'Unknown' ELSE c.name END AS category_name,
         coalesce((SELECT s.profit_margin FROM unnest(c.subcategories) AS x(s)
                   WHERE s.subcategory_id = p.subcategory_id LIMIT 1), 0.0) AS profit_margin
  FROM shop_products p LEFT JOIN shop_categories c ON p.category_id = c.category_id
),
l AS (SELECT transaction_id, generate_subscripts(items, 1) AS line_no, unnest(items) AS it FROM o),
e AS (
  SELECT l.transaction_id, l.line_no,
         {'product_id': l.it.product_id, 'quantity': l.it.quantity, 'unit_price': l.it.unit_price,
          'subtotal': l.it.subtotal, 'product_name': s.product_name, 'category_id': s.category_id,
          'category_name': s.category_name, 'profit_margin': s.profit_margin} AS item
  FROM l LEFT JOIN subs s ON l.it.product_id = s.product_id
),
n AS (SELECT transaction_id, list(item ORDER BY line_no) AS items FROM e GROUP BY 1)
SELECT o.transaction_id, o.session_id, o.user_id, o."timestamp", coalesce(n.items, []) AS items,
       {'subtotal': o.subtotal, 'discount': o.discount,
        'discount_percentage': CASE WHEN o.subtotal > 0
          THEN CAST((CAST(o.discount * 100 AS HUGEINT) * 20000 + CAST(o.subtotal * 100 AS HUGEINT))
                    // (2 * CAST(o.subtotal * 100 AS HUGEINT)) AS DOUBLE) / 100 ELSE 0.0 END,
        'tax': CAST(0 AS DECIMAL(18,2)), 'total': o.total} AS financials,
       o.payment_method, o.status, NULL AS session_context
FROM o LEFT JOIN n USING (transaction_id)
"""

PRODUCT_DOCUMENTS_SQL = """
WITH j AS (
  SELECT p.*, c.category_id AS cid, c.name AS cname,
         list_filter(c.subcategories, lambda s: s.subcategory_id = p.subcategory_id)[1] AS m
  FROM shop_products p LEFT JOIN shop_categories c ON p.category_id = c.category_id
)
SELECT product_id, name, base_price, current_stock, is_active,
       {'id': category_id, 'name': CASE WHEN cid IS NULL THEN 'Unknown' ELSE cname END,
        'subcategory': {'id': subcategory_id, 'name': CASE WHEN m IS NULL THEN 'Unknown' ELSE m.name END,
                        'profit_margin': CASE WHEN m IS NULL THEN 0.0 ELSE m.profit_margin END}} AS category,
       price_history, creation_date
FROM j
"""

TRANSACTION_SESSION_CONTEXT_SQL = """
WITH o AS (SELECT DISTINCT ON (transaction_id) transaction_id, session_id FROM shop_transactions),
s AS (SELECT DISTINCT ON (session_id) session_id, device_profile.type AS device_type,
             coalesce(referrer, 'direct') AS referrer, duration_seconds FROM web_sessions)
SELECT o.transaction_id, o.session_id,
       CASE WHEN s.session_id IS NULL THEN NULL
            ELSE {'device_type': s.device_type, 'referrer': s.referrer, 'duration_seconds': s.duration_seconds} END
         AS session_context
FROM o LEFT JOIN s ON o.session_id = s.session_id
"""
