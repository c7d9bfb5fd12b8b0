"""Batch operators over the app tracker feed (``page_events``).

They rebuild the session shape the web store records (ordered page views,
distinct viewed products, carts) from raw events, and measure the feed's
lateness.  The streaming package applies the same rules incrementally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import norm_page_type, utc_date
from shoplens.functions.frames import distinct_by

SESSION_GAP_SECONDS = 30 * 60
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id (repeated deliveries are identical rows)."""
    return distinct_by(events, "event_id")


def _micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def whole_seconds(later: Column, earlier: Column) -> Column:
    """Seconds between two timestamps, fraction dropped (toward zero)."""
    return (_micros_between(later, earlier) / F.lit(1000000)).cast("long")


def assemble_sessions(events: DataFrame) -> DataFrame:
    """One session row per visit key: times, ordered page views, distinct viewed products."""
    e = distinct_events(events.select("event_id", "session_key", "user_id", "event_time", "event_type", "page_type",
                                      "product_id", "category_id"))
    e = e.filter(F.col("session_key").isNotNull()).withColumn("page_type", norm_page_type("page_type"))
    is_view = F.col("event_type") == F.lit(PAGE_VIEW)
    view = F.when(is_view, F.struct(F.col("event_time").alias("t"), F.col("event_id").alias("id"),
                                    F.col("page_type").alias("page_type"), F.col("product_id").alias("product_id"),
                                    F.col("category_id").alias("category_id")))
    g = e.groupBy("session_key").agg(
        F.max("user_id").alias("user_id"),
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.array_sort(F.collect_list(view)).alias("_views"),
    )
    page_views = F.transform("_views", lambda v: F.struct(v["t"].alias("timestamp"), v["page_type"].alias("page_type"),
                                                          v["product_id"].alias("product_id"),
                                                          v["category_id"].alias("category_id")))
    viewed = F.array_distinct(F.transform(
        F.filter("_views", lambda v: (v["page_type"] == "product_detail") & v["product_id"].isNotNull()),
        lambda v: v["product_id"]))
    return g.select(
        "session_key", "user_id", "start_time", "end_time",
        whole_seconds(F.col("end_time"), F.col("start_time")).alias("duration_seconds"),
        page_views.alias("page_views"), viewed.alias("viewed_products"),
    )


def build_carts(events: DataFrame) -> DataFrame:
    """Per visit and product: summed add-to-cart quantity and the earliest price; zero sums dropped."""
    e = distinct_events(events.select("event_id", "session_key", "event_time", "event_type", "product_id",
                                      "quantity", "price"))
    e = e.filter((F.col("event_type") == F.lit(ADD_TO_CART)) & F.col("session_key").isNotNull()
                 & F.col("product_id").isNotNull())
    g = e.groupBy("session_key", "product_id").agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("long").alias("quantity"),
        F.min_by("price", F.struct("event_time", "event_id")).alias("price"),
    )
    return g.filter(F.col("quantity") != 0)


def event_slots(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Distinct events summed per visit key and slot of ``gap_seconds``.

    Two events of one slot are never more than the gap apart, so sessions only
    ever split between slots, and a visit key with very many events still has few.
    """
    slot = F.floor(F.unix_micros("event_time") / F.lit(gap_seconds * 1_000_000)).alias("slot")
    return events.filter(F.col("session_key").isNotNull()).groupBy("session_key", slot).agg(
        F.max("user_id").alias("user_id"),
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.count("*").alias("event_count"),
        F.count_if(F.col("event_type") == PAGE_VIEW).alias("page_views"),
        F.count_if(F.col("event_type") == ADD_TO_CART).alias("cart_adds"),
    )


def sessions_of_slots(slots: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each visit key, split where the gap between two slots' events exceeds ``gap_seconds``."""
    w = Window.partitionBy("session_key").orderBy("slot")
    gap = _micros_between(F.col("start_time"), F.lag("end_time").over(w))
    starts = F.when(gap.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0)
    numbered = slots.withColumn("_new", starts).withColumn(
        "session_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return numbered.groupBy("session_key", "session_no").agg(
        F.max("user_id").alias("user_id"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        *(F.sum(c).alias(c) for c in ("event_count", "page_views", "cart_adds")),
    )


def sessionize_events(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each visit key's events into sessions at event-time gaps over ``gap_seconds``."""
    e = distinct_events(events.select("event_id", "session_key", "user_id", "event_time", "event_type"))
    return sessions_of_slots(event_slots(e, gap_seconds), gap_seconds)


def product_event_metrics(events: DataFrame) -> DataFrame:
    """Per product and event date: views, cart adds and units added."""
    e = events.filter(F.col("product_id").isNotNull())
    return e.groupBy("product_id", utc_date("event_time").alias("date")).agg(
        F.count_if(F.col("event_type") == PAGE_VIEW).alias("views"),
        F.count_if(F.col("event_type") == ADD_TO_CART).alias("cart_adds"),
        F.sum(F.when(F.col("event_type") == ADD_TO_CART, F.coalesce(F.col("quantity"), F.lit(0))).otherwise(0))
        .cast("long").alias("units_added"),
    )


def visit_funnel_counts(events: DataFrame) -> DataFrame:
    """Per event date: distinct visit keys active, with a cart add, at checkout, at confirmation.

    Each (date, visit) is first reduced to four flags, so the distinct count is
    an ordinary count after one aggregation.
    """
    e = events.filter(F.col("session_key").isNotNull())
    pt = norm_page_type("page_type")
    view = F.col("event_type") == PAGE_VIEW
    per_visit = e.groupBy(utc_date("event_time").alias("date"), "session_key").agg(
        F.max(F.col("event_type") == ADD_TO_CART).alias("cart"),
        F.max(view & (pt == "checkout")).alias("checkout"),
        F.max(view & (pt == "confirmation")).alias("confirmation"),
    )
    return per_visit.groupBy("date").agg(
        F.count("*").alias("active_visits"),
        F.count_if("cart").alias("cart_visits"),
        F.count_if("checkout").alias("checkout_visits"),
        F.count_if("confirmation").alias("confirmation_visits"),
    )


def late_events(events: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Events received more than ``max_delay_seconds`` after they happened ('late')
    or stamped after their arrival ('ahead')."""
    lateness = whole_seconds(F.col("received_at"), F.col("event_time"))
    e = events.select("event_id", "event_time", "received_at", lateness.alias("lateness_seconds"))
    kind = F.when(F.col("lateness_seconds") > max_delay_seconds, F.lit("late")).when(
        F.col("lateness_seconds") < 0, F.lit("ahead"))
    return e.withColumn("kind", kind).filter(F.col("kind").isNotNull())


def approx_top_viewed_products(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed products with their view counts.

    Repeated deliveries are removed by counting distinct event ids, which
    shuffles every id once; in return the counts are exact and meet any error
    bound, however large a product's share.  The ranking is a distributed top-k.
    """
    v = events.filter((F.col("event_type") == PAGE_VIEW) & F.col("product_id").isNotNull())
    counts = v.groupBy("product_id").agg(F.count_distinct("event_id").alias("approx_views"))
    return counts.orderBy(F.desc("approx_views"), F.asc("product_id")).limit(k)
