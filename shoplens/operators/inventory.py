"""Stock ledger: replay requests against opening stock, product by product.

A request is accepted when its quantity is known and the remaining stock covers
it; otherwise it is rejected and stock stays, so a later smaller request may
still pass.  A negative quantity is a delivery and raises the stock.  This is an
ordered fold, not a running sum, and one product may hold most requests.

So the requests are laid out in order and cut into chunks of bounded size, and
every chunk is replayed on its own once its start stock is known.  A chunk turns
its start stock into its end stock by a step function: stocks between two break
points accept the same requests, so each loses the same amount.  Running the
functions one after another gives the start stocks.

Most break points can be left out.  A request never lowers the stock by more
than its quantity, and never below zero, which gives a lower bound from running sums
alone.  A request is only ever rejected while stock is below its quantity, so the true
stock exceeds that bound by at most the product's largest quantity.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.frames import distinct_by
from shoplens.operators.cleaning import distinct_orders
from shoplens.session import new_run_dir
from shoplens.sources import storage

# The functions below travel to the Python workers by value, so the executors
# need numpy, pandas and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BITS = 17
"""A chunk holds at most 2 ** CHUNK_BITS requests."""

FEW_REQUESTS, FEW_STOCKS = 256, 4096

CHUNK = ["product_id", "chunk"]


def order_requests(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines (distinct orders, any status, known time) of catalogue products,
    with the product's opening stock."""
    orders = distinct_orders(transactions.select("transaction_id", "timestamp", "items")).filter(
        F.col("timestamp").isNotNull())
    lines = orders.select("transaction_id", "timestamp", F.posexplode("items").alias("_pos", "_it")).select(
        "transaction_id", "timestamp", (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("_it.product_id").alias("product_id"), F.col("_it.quantity").alias("quantity"),
    )
    return with_opening_stock(lines, products)


def with_opening_stock(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Requests for catalogue products; a missing or negative opening stock counts as 0."""
    stock = F.greatest(F.coalesce("current_stock", F.lit(0)), F.lit(0)).cast("long")
    return requests.join(products.select("product_id", stock.alias("opening_stock")), "product_id")


def _in_chunks(requests: DataFrame, order: Sequence[str], chunk_bits: int) -> DataFrame:
    """The requests stored in order, with rising chunk numbers.

    Range partitioning by product and time splits a product with many requests;
    storing the rows fixes the cut for all later steps.
    """
    spark = requests.sparkSession
    laid = requests.repartitionByRange("product_id", *order).sortWithinPartitions("product_id", *order)
    numbered = laid.withColumn("chunk", F.shiftright(F.monotonically_increasing_id(), chunk_bits))
    return spark.read.parquet(storage.write_version(numbered, new_run_dir(spark, "stock_requests")))


def _lower_bounds(chunked: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per chunk: opening stock, the next chunk of the product, the least possible
    stock at its start and how far the true stock can lie above that."""
    so_far = F.sum("quantity").over(
        Window.partitionBy(*CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    chunks = chunked.withColumn("so_far", so_far).groupBy(*CHUNK).agg(
        F.max("opening_stock").alias("opening_stock"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("total"),
        F.greatest(F.max("so_far"), F.lit(0)).alias("peak"),
        F.greatest(F.max("quantity"), F.lit(0)).cast("long").alias("largest"))
    product = Window.partitionBy("product_id")
    earlier = product.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return chunks.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0))).select(
        *CHUNK, "opening_stock", F.lead("chunk").over(product.orderBy("chunk")).alias("next"),
        (F.greatest("opening_stock", F.max(F.col("peak") + F.col("before")).over(earlier)) - F.col("before")).alias("low"),
        F.max("largest").over(product).alias("width"))


def steps(quantities: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """What stocks from ``low`` to ``high`` lose over the requests: the stock at which each step begins, and its loss.

    A wide range of stocks over many requests is put together from two halves, so
    that requests are only tried against the steps of a few others.
    """
    if len(quantities) <= FEW_REQUESTS or high - low <= FEW_STOCKS:
        return _tried(quantities, low, high)
    half = len(quantities) // 2
    starts, lost = steps(quantities[:half], low, high)
    left, most = starts - lost, np.append(starts[1:] - 1, high) - lost
    then, also_lost = steps(quantities[half:], int(left.min()), int(most.max()))
    first, last = np.searchsorted(then, left, "right") - 1, np.searchsorted(then, most, "right") - 1
    step = np.repeat(np.arange(len(starts)), last - first + 1)
    after = np.arange(len(step)) - np.searchsorted(step, step) + first[step]
    return np.maximum(left[step], then[after]) + lost[step], lost[step] + also_lost[after]


def _tried(quantities: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    starts, lost = np.array([low], np.int64), np.zeros(1, np.int64)
    for quantity in quantities.tolist():
        covered = starts - lost >= quantity
        # Lower stocks of a step may not cover the request while its higher ones do.
        split = np.flatnonzero(~covered & (np.append(starts[1:], high + 1) - lost > quantity))
        if len(split):
            starts = np.insert(starts, split + 1, lost[split] + quantity)
            lost = np.insert(lost, split + 1, lost[split])
            covered = np.insert(covered, split + 1, True)
        lost += covered * quantity
    return starts, lost


def _chunk_steps(order: Sequence[str]):
    def fold(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        quantities = rows.sort_values(list(order))["quantity"].dropna().astype("int64").to_numpy()
        starts, lost = steps(quantities, int(first["low"]), int(first["low"] + first["width"]))
        return pd.DataFrame({"product_id": [first["product_id"]], "next": [first["next"]],
                             "opening_stock": [first["opening_stock"]], "starts": [starts], "lost": [lost]})
    return fold


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The true start stock of every later chunk; chunks arrive product by product, in order."""
    product, stock = None, 0
    for batch in batches:
        found = []
        for of, opening, starts, lost in zip(*(batch[c] for c in ("product_id", "opening_stock", "starts", "lost"))):
            if of.as_py() != product:
                product, stock = of.as_py(), opening.as_py()
            step = np.searchsorted(starts.values.to_numpy(), stock, "right") - 1
            stock -= lost[int(step)].as_py()
            found.append(stock)
        yield pa.record_batch([batch["product_id"], batch["next"], pa.array(found, pa.int64())], ["product_id", "chunk", "start"])


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accept or reject requests that arrive chunk by chunk in order."""
    current, stock = None, 0
    for batch in batches:
        accepted, left = [], []
        for product, chunk, start, quantity in zip(
                *(batch[c].to_pylist() for c in ("product_id", "chunk", "start", "quantity"))):
            if (product, chunk) != current:
                current, stock = (product, chunk), start
            covered = quantity is not None and quantity <= stock
            if covered:
                stock -= quantity
            accepted.append(covered)
            left.append(stock)
        yield batch.append_column("accepted", pa.array(accepted, pa.bool_())).append_column(
            "stock_after", pa.array(left, pa.int64()))


def replay_requests(requests: DataFrame, order: Sequence[str], chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """``requests`` (product_id, quantity, opening_stock and others) with accepted and stock_after.

    ``order`` names columns that put the requests of a product in a total order.
    """
    chunked = _in_chunks(requests, order, chunk_bits)
    bounds = _lower_bounds(chunked, order)
    # Only a chunk with another one behind it has to hand its stock on.
    ends = chunked.select(*CHUNK, *order, "quantity").join(bounds.where("next is not null"), CHUNK).groupBy(
        *CHUNK).applyInPandas(
        _chunk_steps(order), "product_id string, next long, opening_stock long, starts array<long>, lost array<long>")
    later = ends.repartition("product_id").sortWithinPartitions("product_id", "next").mapInArrow(
        _follow, "product_id string, chunk long, start long")
    ready = chunked.join(later, CHUNK, "left").withColumn("start", F.coalesce("start", "opening_stock"))
    schema = ready.schema.add("accepted", "boolean").add("stock_after", "long")
    return ready.repartition(*CHUNK).sortWithinPartitions(*CHUNK, *order).mapInArrow(_replay, schema)


def stock_ledger(transactions: DataFrame, products: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """One row per order line: accepted or not, and the stock left after it."""
    replayed = replay_requests(
        order_requests(transactions, products), ["timestamp", "transaction_id", "line_no"], chunk_bits)
    return replayed.select("transaction_id", "line_no", "product_id", "quantity", "accepted",
                           F.col("stock_after").cast("int").alias("stock_after"))


def request_ledger(requests: DataFrame, products: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """The same for a feed of stock requests and deliveries, each request_id once."""
    distinct = distinct_by(requests.select("request_id", "product_id", "requested_at", "quantity"), "request_id")
    replayed = replay_requests(with_opening_stock(distinct, products), ["requested_at", "request_id"], chunk_bits)
    return replayed.select("request_id", "product_id", "quantity", "accepted", "stock_after")
