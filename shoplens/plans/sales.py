"""Sales plans: daily category sales, top categories, pivot and trend, totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import sales as S
from shoplens.session import new_run_dir
from shoplens.sources import storage
from shoplens.sources import tables as T


def daily_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    return S.daily_sales_by_category(T.transactions(spark, root), T.products(spark, root), T.categories(spark, root))


def top_categories(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return S.top_categories(daily_sales_by_category(spark, root), n)


def top_category_sales(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    daily = daily_sales_by_category(spark, root)
    return S.top_category_sales(daily, S.top_categories(daily, n))


def category_revenue_pivot(spark: SparkSession, root: str) -> DataFrame:
    daily = daily_sales_by_category(spark, root)
    return S.category_revenue_pivot(daily, S.category_names(T.categories(spark, root)))


def category_revenue_trend(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    daily = storage.computed_once(daily_sales_by_category(spark, root), new_run_dir(spark, "daily_sales"))
    return S.category_revenue_trend(daily, S.top_categories(daily, n))


def category_gross_margin(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.operators.documents import product_documents

    docs = product_documents(T.products(spark, root), T.categories(spark, root))
    return S.category_gross_margin(T.transactions(spark, root), docs)


def dataset_totals(spark: SparkSession, root: str) -> DataFrame:
    return S.dataset_totals(T.products(spark, root), T.transactions(spark, root))


_DAILY = """
WITH o AS (
  SELECT DISTINCT ON (transaction_id) transaction_id, "timestamp", items FROM shop_transactions
  WHERE status = 'completed'
),
l AS (SELECT transaction_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date, unnest(items) AS it FROM o),
d AS (
  SELECT l.date, p.category_id,
         CASE WHEN p.product_id IS NULL THEN NULL WHEN c.category_id IS NULL THEN 'Unknown' ELSE c.name END
           AS category_name,
         CAST(sum(l.it.subtotal) AS DECIMAL(18,2)) AS revenue, CAST(sum(l.it.quantity) AS BIGINT) AS units_sold,
         count(DISTINCT l.transaction_id) AS transaction_count
  FROM l LEFT JOIN shop_products p ON l.it.product_id = p.product_id
         LEFT JOIN shop_categories c ON p.category_id = c.category_id
  GROUP BY ALL
),
top AS (
  SELECT row_number() OVER (ORDER BY revenue DESC, category_name) AS rank, category_name, revenue FROM (
    SELECT category_name, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue FROM d
    WHERE category_name IS NOT NULL GROUP BY category_name)
  ORDER BY rank LIMIT 5
)
"""

DAILY_SALES_BY_CATEGORY_SQL = _DAILY + "SELECT * FROM d"

TOP_CATEGORIES_SQL = _DAILY + "SELECT CAST(rank AS INTEGER) AS rank, category_name, revenue FROM top"

TOP_CATEGORY_SALES_SQL = _DAILY + "SELECT * FROM d WHERE category_name IN (SELECT category_name FROM top)"

CATEGORY_REVENUE_TREND_SQL = _DAILY + """
, s AS (SELECT date, category_name, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue FROM d
        WHERE category_name IN (SELECT category_name FROM top) GROUP BY ALL),
grid AS (SELECT DISTINCT s.date, t.category_name FROM s, top t WHERE s.date IS NOT NULL),
g AS (SELECT grid.date, grid.category_name, s.revenue FROM grid LEFT JOIN s USING (date, category_name))
SELECT date, category_name, revenue,
       avg(CAST(revenue AS DOUBLE)) OVER (PARTITION BY category_name ORDER BY date
                                          ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean
FROM g
"""

DATASET_TOTALS_SQL = """
SELECT (SELECT CAST(sum(current_stock) AS BIGINT) FROM shop_products) AS remaining_stock,
       (SELECT CAST(sum(total) AS DECIMAL(18,2)) FROM (SELECT DISTINCT ON (transaction_id) total
          FROM shop_transactions WHERE transaction_id IS NOT NULL)) AS all_status_revenue,
       (SELECT count(DISTINCT transaction_id) FROM shop_transactions) AS order_count
"""

CATEGORY_GROSS_MARGIN_SQL = """
WITH o AS (
  SELECT DISTINCT ON (transaction_id) transaction_id, "timestamp", items FROM shop_transactions
  WHERE status = 'completed'
),
l AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, unnest(items) AS it FROM o),
p AS (
  SELECT p.product_id, p.category_id,
         CASE WHEN c.category_id IS NULL THEN 'Unknown' ELSE c.name END AS category_name,
         CAST(coalesce((SELECT s.profit_margin FROM unnest(c.subcategories) AS x(s)
                        WHERE s.subcategory_id = p.subcategory_id LIMIT 1), 0.0) AS DECIMAL(10,6)) AS margin
  FROM shop_products p LEFT JOIN shop_categories c ON p.category_id = c.category_id
)
SELECT l.date, p.category_id, p.category_name, CAST(sum(l.it.subtotal) AS DECIMAL(18,2)) AS revenue,
       CAST(round(sum(l.it.subtotal * p.margin), 2) AS DECIMAL(18,2)) AS gross_margin
FROM l LEFT JOIN p ON l.it.product_id = p.product_id
GROUP BY ALL
"""
