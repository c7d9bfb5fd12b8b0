"""Daily category sales, top categories and the smoothed revenue trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY, utc_date
from shoplens.functions.frames import one_row, ranked_top
from shoplens.operators.cleaning import COMPLETED, distinct_orders
from shoplens.operators.documents import UNKNOWN

TREND_ROWS = 7


def daily_sales_by_category(transactions: DataFrame, products: DataFrame, categories: DataFrame,
                            status: str = COMPLETED, already_distinct: bool = False) -> DataFrame:
    """Per (date, category_id, category_name) over completed orders: item revenue
    before discount, units and distinct orders.

    Lines of unknown products have a null category; a known product whose
    category is missing reads 'Unknown'.  Lines are counted straight from the
    flat exploded items, so no re-nesting shuffle is needed.
    """
    orders = transactions.filter(F.col("status") == F.lit(status)).select("transaction_id", "timestamp", "items")
    if not already_distinct:
        orders = distinct_orders(orders)
    lines = orders.select(
        "transaction_id", utc_date("timestamp").alias("date"), F.inline("items")
    ).select("transaction_id", "date", "product_id", "quantity", "subtotal")
    prod = products.select(F.col("product_id").alias("_pid"), F.col("category_id").alias("_cid"))
    cats = categories.select(F.col("category_id").alias("_cat"), F.col("name").alias("_cname"))
    enriched = (
        lines.join(prod, lines["product_id"] == prod["_pid"], "left")
        .join(F.broadcast(cats), F.col("_cid") == F.col("_cat"), "left")
        .select(
            "transaction_id", "date", "quantity", "subtotal",
            F.col("_cid").alias("category_id"),
            F.when(F.col("_pid").isNull(), F.lit(None).cast("string"))
            .when(F.col("_cat").isNull(), F.lit(UNKNOWN))
            .otherwise(F.col("_cname")).alias("category_name"),
        )
    )
    agg = enriched.groupBy("date", "category_id", "category_name").agg(
        F.sum("subtotal").alias("_rev"),
        F.sum("quantity").alias("units_sold"),
        F.count_distinct("transaction_id").alias("transaction_count"),
    )
    return agg.select(
        "date", "category_id", "category_name", F.col("_rev").cast(MONEY).alias("revenue"),
        F.col("units_sold").cast("long").alias("units_sold"), "transaction_count",
    )


def top_categories(daily: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` category names with the highest summed revenue (ties by name)."""
    by_name = (
        daily.filter(F.col("category_name").isNotNull())
        .groupBy("category_name")
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    )
    return ranked_top(by_name, [F.desc("revenue"), F.asc("category_name")], n)


def top_category_sales(daily: DataFrame, top: DataFrame) -> DataFrame:
    """Daily rows of the top category names (a semi join with the <= n-row top list)."""
    return daily.join(F.broadcast(top.select("category_name")), "category_name", "left_semi").select(
        "date", "category_id", "category_name", "revenue", "units_sold", "transaction_count"
    )


def category_names(categories: DataFrame) -> list[str]:
    """Distinct category names of the fixed category table plus 'Unknown' (a bounded list)."""
    names = {r[0] for r in categories.select("name").distinct().collect()}
    names.add(UNKNOWN)
    return sorted(names)


def category_revenue_pivot(daily: DataFrame, names: list[str]) -> DataFrame:
    """Date by category-name matrix of summed revenue; gaps stay null.

    ``names`` fixes the output columns so Spark need not scan for them first.
    """
    return (
        daily.filter(F.col("category_name").isNotNull())
        .groupBy("date")
        .pivot("category_name", names)
        .agg(F.sum("revenue").cast(MONEY))
        .orderBy("date")
    )


def category_revenue_trend(daily: DataFrame, top: DataFrame, rows: int = TREND_ROWS) -> DataFrame:
    """Revenue of each top name on every grid date, with a trailing ``rows``-row mean.

    Grid dates are the dates on which any top name sold; a name gets a row
    (revenue null) on dates it did not sell, and the mean skips nulls.  The
    grid is built by exploding the <= n top names onto each date, so no cross
    join is planned; the window runs per name over the bounded date grid.
    """
    sales = top_category_sales(daily, top)
    per_name = sales.groupBy("date", "category_name").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    names = top.agg(F.collect_list("category_name").alias("names"))
    dates = sales.filter(F.col("date").isNotNull()).select("date").distinct()
    names_col = names.select("names").scalar()
    grid = dates.select("date", F.explode(names_col).alias("category_name"))
    g = grid.join(per_name, ["date", "category_name"], "left")
    w = Window.partitionBy("category_name").orderBy("date").rowsBetween(-(rows - 1), Window.currentRow)
    return g.select("date", "category_name", "revenue", F.avg(F.col("revenue").cast("double")).over(w).alias("rolling_mean"))


def dataset_totals(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Remaining stock over all products and revenue over all orders of any status."""
    stock = products.agg(F.sum("current_stock").cast("long").alias("remaining_stock"))
    orders = distinct_orders(transactions.select("transaction_id", "total"))
    rev = orders.agg(F.sum("total").cast(MONEY).alias("all_status_revenue"), F.count("*").alias("order_count"))
    return one_row(stock, rev)


def category_gross_margin(transactions: DataFrame, product_docs: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Per (date, category) over completed orders: item revenue and estimated gross
    margin, the sum of line subtotal times the product's subcategory margin.

    Margins are applied as exact decimals (6 places) and the sum is rounded
    half-up to cents; lines of unknown products add revenue but no margin.
    """
    orders = distinct_orders(
        transactions.filter(F.col("status") == F.lit(status)).select("transaction_id", "timestamp", "items"))
    lines = orders.select(utc_date("timestamp").alias("date"), F.inline("items")).select(
        "date", "product_id", "subtotal")
    look = product_docs.select(
        F.col("product_id").alias("_pid"), F.col("category.id").alias("category_id"),
        F.col("category.name").alias("category_name"),
        F.col("category.subcategory.profit_margin").cast("decimal(10,6)").alias("_margin"))
    j = lines.join(look, lines["product_id"] == look["_pid"], "left")
    agg = j.groupBy("date", "category_id", "category_name").agg(
        F.sum("subtotal").alias("_rev"), F.sum(F.col("subtotal") * F.col("_margin")).alias("_gm"))
    return agg.select(
        "date", "category_id", "category_name", F.col("_rev").cast(MONEY).alias("revenue"),
        F.round("_gm", 2).cast(MONEY).alias("gross_margin"),
    )
