"""Reminders for carts left behind, withdrawn when an order turns up late.

The stream keeps a small state per visit: the adds after its last order
confirmation, that confirmation's time, and its latest known user.  An add before a
confirmation can never open again, so it is forgotten, and with it the need to
remember event ids: an add delivered twice is found in the state or lies before the
confirmation.  Whenever events of a visit arrive, its reminder is worked out
anew.  If a late confirmation closes the cart, a row without units takes back what an
earlier batch reported.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import norm_page_type
from shoplens.operators import tracker as E
from shoplens.streaming.sinks import VersionedBatchSink
from shoplens.streaming.tracker import FeedSource, _run

# The function below travels to the Python workers by value, so the executors need
# pandas and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REMINDER = ("session_key string, user_id string, last_add_time timestamp, products bigint, units bigint, "
            "cart_value decimal(18,2)")
OUTPUT = "session_key string, user_id string, last_add bigint, products bigint, units bigint, cents bigint"
STATE = ("adds array<struct<event_id:bigint,at:bigint,product_id:string,quantity:bigint,cents:bigint>>, ordered bigint, "
         "user_at bigint, user_event bigint, user_id string, reported boolean")


def _remind(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Take a visit's new events into its state; report its open cart, or take back an earlier report."""
    adds, ordered, user_at, user_event, user_id, reported = state.get if state.exists else ([], None, None, None, None, False)
    open_adds = {add[0]: tuple(add) for add in adds}
    user = (user_at, user_event, user_id) if user_id is not None else None
    for batch in batches:
        for event_id, at, kind, product, quantity, cents, user_id in batch[
                ["event_id", "at", "kind", "product_id", "quantity", "cents", "user_id"]].itertuples(index=False, name=None):
            if kind == "order":
                ordered = at if ordered is None else max(ordered, at)
            elif kind == "add":
                open_adds[event_id] = (event_id, at, product if isinstance(product, str) else None, quantity, cents)
            if isinstance(user_id, str) and (user is None or (at, event_id) > user[:2]):
                user = (at, event_id, user_id)
    left = [add for add in open_adds.values() if ordered is None or add[1] > ordered]
    state.update((left, ordered, *(user or (None, None, None)), bool(left)))
    if left or reported:
        yield pd.DataFrame({
            "session_key": [key[0]], "user_id": [user[2] if user else None], "last_add": [max((a[1] for a in left), default=None)],
            "products": [len({a[2] for a in left} - {None})], "units": [sum(a[3] for a in left)],
            "cents": [sum(a[3] * a[4] for a in left)]}).astype({"last_add": "Int64"})


def cart_reminders(spark: SparkSession, source: FeedSource, work: str) -> DataFrame:
    """One row per visit with products in the cart that no order followed, over the whole stream, late events included."""
    sink = VersionedBatchSink(f"{work}/reminders")
    is_order = (F.col("event_type") == E.PAGE_VIEW) & (norm_page_type("page_type") == "confirmation")
    is_add = (F.col("event_type") == E.ADD_TO_CART) & (F.col("quantity") > 0)
    events = source.stream(spark).where("session_key IS NOT NULL").select(
        "session_key", "event_id", F.unix_micros("event_time").alias("at"),
        F.when(is_order, "order").when(is_add, "add").otherwise("other").alias("kind"), "product_id",
        F.coalesce("quantity", F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(F.col("price") * 100, F.lit(0)).cast("long").alias("cents"), "user_id")
    told = events.where("kind != 'other' OR user_id IS NOT NULL").groupBy("session_key").applyInPandasWithState(
        _remind, OUTPUT, STATE, "update", "NoTimeout")
    rows = told.select("session_key", "user_id", F.timestamp_micros("last_add").alias("last_add_time"), "products", "units",
                       (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("cart_value"))
    _run(rows.writeStream.outputMode("update").foreachBatch(lambda df, n: sink.write(df, n)), f"{work}/_checkpoint_reminders")
    return sink.read_latest(spark, REMINDER, ["session_key"]).where("units > 0")
