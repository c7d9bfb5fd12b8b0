"""Cart reminders over made-up tracker events that arrive late, twice, and around restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.session import new_run_dir
from shoplens.sources.schemas import PAGE_EVENTS_DDL
from shoplens.streaming.reminders import cart_reminders
from shoplens.streaming.tracker import FeedSource


def add(event_id, visit, minute, product="p1", quantity=1, price=2.5, user=None):
    return event_id, visit, user, minute, "add_to_cart", "product_detail", product, quantity, price


def view(event_id, visit, minute, page, user=None):
    return event_id, visit, user, minute, "page_view", page, None, None, None


def test_late_confirmation_takes_a_reminder_back(spark):
    run = new_run_dir(spark, "reminders")
    source = FeedSource(f"{run}/landing/*", files_per_batch=1)

    def deliver(number, *events):
        columns = "event_id long, session_key string, user_id string, minute int, event_type string, page_type string, " \
                  "product_id string, quantity int, price double"
        rows = spark.createDataFrame(events, columns).withColumn("event_time", F.timestamp_seconds(F.col("minute") * 60))
        full = rows.select(*(F.col(name).cast(kind) if name in rows.columns else F.lit(None).cast(kind).alias(name)
                             for name, kind in (part.split(" ", 1) for part in PAGE_EVENTS_DDL.split(", "))))
        full.coalesce(1).write.parquet(f"{run}/landing/{number}")
        return {r["session_key"]: (r["user_id"], r["products"], r["units"], float(r["cart_value"]))
                for r in cart_reminders(spark, source, run).collect()}

    first = deliver(1, add(1, "left", 10), add(1, "left", 10), add(2, "left", 12, "p2", 3, None), add(3, "bought", 10),
                    add(4, "zero", 10, quantity=0), add(5, None, 10), view(6, "left", 9, "home", "u1"))
    assert first == {"left": ("u1", 2, 4, 2.5), "bought": (None, 1, 1, 2.5)}
    # The order came before the second add of "left", and a first add is delivered once more.
    second = deliver(2, view(7, "bought", 20, " CONFIRMATION"), view(8, "left", 11, "confirmation"), add(1, "left", 10),
                     view(9, "left", 8, "home", "u0"))
    assert second == {"left": ("u1", 1, 3, 0.0)}
    third = deliver(3, add(10, "bought", 20), add(11, "bought", 21, "p3", 2), view(12, "left", 12, "confirmation", "u2"))
    assert third == {"bought": (None, 1, 2, 5.0)}
