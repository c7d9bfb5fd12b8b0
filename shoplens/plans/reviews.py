"""Jobs over visits and orders together: what led to an order, who came back, what to show next, and what doesn't add up."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import accounts, attribution, audience, audit, cohorts, edits, propensity, recommend, restock
from shoplens.plans import refresh
from shoplens.session import new_run_dir, table_dir
from shoplens.sources import files, storage
from shoplens.sources import tables as T


def order_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Store every completed order with the visit that led to it, and orders and revenue per traffic source."""
    target = table_dir(spark, "order_attribution")
    files.replace_table(attribution.order_attribution(T.transactions(spark, root), T.sessions(spark, root)), target)
    credited = files.read_table(spark, target)
    files.replace_table(attribution.revenue_per_referrer(credited), f"{target}/_per_referrer")
    return credited


def buyer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.buyer_cohorts(T.transactions(spark, root))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for every user, by what is viewed together with those they have seen."""
    return recommend.product_recommendations(T.sessions(spark, root), T.products(spark, root))


def purchase_propensity(spark: SparkSession, root: str,
                        cutoff: dt.datetime = dt.datetime(2026, 8, 30, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Every user's chance of an order in the 30 days from the cutoff on."""
    return propensity.purchase_propensity(T.users(spark, root), T.sessions(spark, root), T.transactions(spark, root), cutoff)


def restock_job(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2026, 9, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """What every product is expected to sell in the two weeks from the cutoff on, and how much to buy in."""
    target = table_dir(spark, "restock")
    files.replace_table(restock.restock(T.products(spark, root), T.transactions(spark, root), cutoff), target)
    return files.read_table(spark, target)


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts that share network addresses, with the discounts they took."""
    return accounts.linked_accounts(T.sessions(spark, root), T.transactions(spark, root))


def document_edits(spark: SparkSession, root: str) -> DataFrame:
    """Length and tokens of every shop text after each of its edits."""
    return edits.document_edits(T.read(spark, root, "text_edits"))


def audience_job(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary of each day's visitors and buyers, and report the last 7 and 30 days of every date from these."""
    stored = refresh.take_in_audience(T.sessions(spark, root), T.transactions(spark, root), new_run_dir(spark, "audience"))
    return audience.audience(stored)


def store_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Check the stored tables against each other; broken records are stored whole, apart from the good ones.

    Returns one row per broken rule and record.  ``<target>/counts`` tells for every rule how
    many records were checked and how many break it.
    """
    target = table_dir(spark, "store_audit")
    users, sessions, products = T.users(spark, root), T.sessions(spark, root), T.products(spark, root)
    marked = {
        "orders": audit.marked_orders(T.transactions(spark, root), users, sessions, products),
        "sessions": audit.marked_sessions(sessions, users),
        "products": audit.marked_products(products, T.categories(spark, root)),
        "users": audit.marked_users(users),
    }
    counts, broken = [], []
    for name, records in marked.items():
        # One write sorts good and broken records into folders of their own.
        records = records.withColumn("sound", F.size("broken_rules") == 0)
        files.replace_table(records, f"{target}/{name}", partition_by="sound")
        stored = storage.read_current(spark, f"{target}/{name}", schema=records.schema)
        counts.append(audit.rule_counts(stored, name))
        broken.append(audit.broken(stored.where("NOT sound"), name))
    files.replace_table(reduce(DataFrame.union, counts), f"{target}/counts")
    return reduce(DataFrame.union, broken)


ORDER_ATTRIBUTION_SQL = """
WITH o AS (
  SELECT DISTINCT transaction_id, session_id, user_id, "timestamp", total FROM shop_transactions WHERE status = 'completed'
),
s AS (SELECT DISTINCT session_id, user_id, start_time, coalesce(referrer, 'direct') AS referrer FROM web_sessions),
last AS (
  SELECT o.transaction_id, s.session_id, s.referrer,
         row_number() OVER (PARTITION BY o.transaction_id ORDER BY s.start_time DESC, s.session_id) AS n
  FROM o JOIN s ON s.user_id = o.user_id AND s.start_time <= o."timestamp"
)
SELECT o.transaction_id, coalesce(s.session_id, l.session_id) AS credited_session_id,
       CASE WHEN s.session_id IS NOT NULL THEN 'session' WHEN l.session_id IS NOT NULL THEN 'last_visit' ELSE 'none' END
         AS credited_by,
       CASE WHEN s.session_id IS NOT NULL THEN s.referrer ELSE l.referrer END AS referrer, o.total
FROM o LEFT JOIN s USING (session_id) LEFT JOIN last l ON l.transaction_id = o.transaction_id AND l.n = 1
"""

BUYER_COHORTS_SQL = """
WITH o AS (
  SELECT user_id, CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week, total
  FROM (SELECT DISTINCT transaction_id, user_id, "timestamp", total FROM shop_transactions
        WHERE status = 'completed' AND user_id IS NOT NULL AND "timestamp" IS NOT NULL)
),
b AS (SELECT user_id, min(week) AS cohort_week FROM o GROUP BY user_id),
c AS (SELECT cohort_week, count(*) AS buyers FROM b GROUP BY cohort_week),
g AS (
  SELECT cohort_week, buyers, CAST(unnest(range(0, 1 + (SELECT max(week) FROM o) - cohort_week, 7)) // 7 AS INTEGER) AS week_no
  FROM c
),
a AS (
  SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no, count(DISTINCT user_id) AS active, sum(total) AS revenue
  FROM o JOIN b USING (user_id) GROUP BY ALL
)
SELECT cohort_week, week_no, buyers, coalesce(active, 0) AS active_buyers,
       CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue, coalesce(active, 0) / buyers AS retention
FROM g LEFT JOIN a USING (cohort_week, week_no)
"""

LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE used AS (
  SELECT DISTINCT geo_data.ip_address AS address, user_id FROM web_sessions WHERE geo_data.ip_address <> '' AND user_id IS NOT NULL
),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM used a JOIN used b ON a.address = b.address AND a.user_id <> b.user_id),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
members AS (SELECT a AS user_id, min(b) AS group_id FROM reach GROUP BY a),
o AS (SELECT DISTINCT transaction_id, user_id, discount FROM shop_transactions),
per_group AS (
  SELECT group_id, count(DISTINCT user_id) AS accounts, count(transaction_id) AS orders, coalesce(sum(discount), 0) AS discount
  FROM members LEFT JOIN o USING (user_id) GROUP BY group_id
)
SELECT user_id, group_id, accounts, orders, discount FROM members JOIN per_group USING (group_id)
"""

STORE_AUDIT_SQL = """
WITH o AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
SELECT 'order_user' AS rule, transaction_id AS record_id FROM o
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users)
UNION ALL SELECT 'order_session', transaction_id FROM o
WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM web_sessions)
UNION ALL SELECT DISTINCT 'order_product', transaction_id FROM (SELECT transaction_id, unnest(items).product_id AS p FROM o)
WHERE p IS NOT NULL AND p NOT IN (SELECT product_id FROM shop_products)
UNION ALL SELECT 'order_subtotal', transaction_id FROM o
WHERE subtotal <> coalesce(list_sum(list_transform(items, lambda i: coalesce(i.subtotal, 0))), 0)
UNION ALL SELECT 'order_total', transaction_id FROM o WHERE total <> subtotal - discount
UNION ALL SELECT DISTINCT 'session_user', session_id FROM web_sessions
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users)
UNION ALL SELECT 'product_category', product_id FROM shop_products
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM shop_categories)
UNION ALL SELECT 'user_dates', user_id FROM shop_users WHERE last_active < registration_date
"""

PRODUCT_RECOMMENDATIONS_SQL = """
WITH v AS (
  SELECT DISTINCT session_id, user_id, unnest(viewed_products) AS p FROM web_sessions
),
s AS (SELECT * FROM v WHERE p IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM s GROUP BY p),
l AS (
  SELECT a.p AS seen, b.p AS candidate, count(*) / sqrt(any_value(na.n)::DOUBLE * any_value(nb.n)) AS likeness
  FROM s a JOIN s b ON a.session_id = b.session_id AND a.p <> b.p JOIN n na ON na.p = a.p JOIN n nb ON nb.p = b.p
  GROUP BY a.p, b.p
),
u AS (SELECT DISTINCT user_id, p FROM s WHERE user_id IS NOT NULL),
c AS (
  SELECT u.user_id, l.candidate AS product_id, round(sum(l.likeness), 9) AS score
  FROM u JOIN l ON l.seen = u.p JOIN shop_products o ON o.product_id = l.candidate AND o.is_active AND o.current_stock > 0
  WHERE NOT EXISTS (SELECT 1 FROM u w WHERE w.user_id = u.user_id AND w.p = l.candidate)
  GROUP BY u.user_id, l.candidate
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, product_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank FROM c WHERE score > 0)
WHERE rank <= 10
"""
