"""Inventory plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import inventory
from shoplens.sources import tables as T


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_ledger(T.transactions(spark, root), T.products(spark, root))


def request_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The feed of stock requests and deliveries replayed against opening stock."""
    return inventory.request_ledger(T.read(spark, root, "stock_requests"), T.products(spark, root))


STOCK_LEDGER_SQL = """
WITH RECURSIVE o AS (
  SELECT DISTINCT ON (transaction_id) transaction_id, "timestamp", items FROM shop_transactions
  WHERE "timestamp" IS NOT NULL
),
l AS (
  SELECT o.transaction_id, o."timestamp", CAST(generate_subscripts(o.items, 1) AS INTEGER) AS line_no,
         unnest(o.items) AS it FROM o
),
r AS (
  SELECT l.transaction_id, l.line_no, l.it.product_id AS product_id, l.it.quantity AS quantity, p.current_stock,
         row_number() OVER (PARTITION BY l.it.product_id ORDER BY l."timestamp", l.transaction_id, l.line_no) AS k
  FROM l JOIN shop_products p ON l.it.product_id = p.product_id
),
f AS (
  SELECT product_id, k, transaction_id, line_no, quantity,
         quantity IS NOT NULL AND quantity <= current_stock AS accepted,
         CASE WHEN quantity IS NOT NULL AND quantity <= current_stock THEN current_stock - quantity
              ELSE current_stock END AS stock_after
  FROM r WHERE k = 1
  UNION ALL
  SELECT r.product_id, r.k, r.transaction_id, r.line_no, r.quantity,
         r.quantity IS NOT NULL AND r.quantity <= f.stock_after,
         CASE WHEN r.quantity IS NOT NULL AND r.quantity <= f.stock_after THEN f.stock_after - r.quantity
              ELSE f.stock_after END
  FROM f JOIN r ON r.product_id = f.product_id AND r.k = f.k + 1
)
SELECT transaction_id, line_no, product_id, quantity, accepted, CAST(stock_after AS INTEGER) AS stock_after FROM f
"""
