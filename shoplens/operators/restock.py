"""How much of every product will be ordered in the next days, and how much to buy in.

A product's next period is estimated from its last one and from its whole history.  How
much either counts is learned from earlier periods, each seen from its own start, so
nothing after the cutoff can reach an estimate.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.cleaning import distinct_orders

FEATURES = ["last_period", "usual_period"]


def units_before(transactions: DataFrame, cutoff: dt.datetime, days: int) -> DataFrame:
    """Rows (product_id, period, units): what was ordered in each period of ``days``, period 1 being the last before the cutoff."""
    lines = F.transform("items", lambda i: F.struct(i["product_id"].alias("product_id"), i["quantity"].alias("quantity")))
    orders = distinct_orders(transactions.where(F.col("timestamp") < F.lit(cutoff)).select("transaction_id", "timestamp", lines.alias("items")))
    age = F.lit(cutoff).cast("double") - F.col("timestamp").cast("double")
    return orders.select(F.ceil(age / (86400 * days)).cast("int").alias("period"), F.inline("items")).groupBy("product_id", "period").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def _seen_from(units: DataFrame, products: DataFrame, period: int, periods: float) -> DataFrame:
    """``FEATURES`` of every product as known when ``period`` began, and what was then ordered in it."""
    def total(condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("units"))), F.lit(0)).cast("double")

    sums = units.groupBy("product_id").agg(
        total(f"period = {period + 1}").alias("last_period"), (total(f"period > {period}") / (periods - period)).alias("usual_period"),
        total(f"period = {period}").alias("label"))
    return products.select("product_id").join(sums, "product_id", "left").na.fill(0.0)


def restock(products: DataFrame, transactions: DataFrame, cutoff: dt.datetime, days: int = 14, learn_from: int = 3) -> DataFrame:
    """Rows (product_id, expected_units, order_units) for every product.

    ``expected_units`` estimates what is ordered in the ``days`` from the cutoff on;
    ``order_units`` is what the stock lacks for it, nothing for products no longer
    sold.  The last ``learn_from`` periods that have an earlier one are learned from;
    with less history every product is expected to sell as before.
    """
    first = transactions.where(F.col("timestamp") < F.lit(cutoff)).agg(F.min("timestamp").cast("double")).first()[0]
    # A started period counts by its share, as its orders do.
    periods = max(1.0, (cutoff.timestamp() - first) / (86400 * days)) if first is not None else 1.0
    units = units_before(transactions, cutoff, days)
    asked = _seen_from(units, products, 0, periods)
    known = [_seen_from(units, products, period, periods) for period in range(1, learn_from + 1) if period + 1 <= periods]
    if known:
        regression = LinearRegression(featuresCol="features", regParam=0.01, solver="normal", predictionCol="expected")
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(reduce(DataFrame.union, known))
        expected = model.transform(asked)
    else:
        expected = asked.withColumn("expected", F.col("usual_period"))
    estimate = expected.select("product_id", F.greatest("expected", F.lit(0.0)).alias("expected_units"))
    lacking = F.greatest(F.ceil(F.col("expected_units") - F.coalesce("current_stock", F.lit(0))), F.lit(0))
    return products.select("product_id", "current_stock", "is_active").join(estimate, "product_id").select(
        "product_id", "expected_units", F.when(F.col("is_active"), lacking).otherwise(0).cast("bigint").alias("order_units"))
