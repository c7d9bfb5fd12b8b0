"""Session-level clickstream metrics: product daily metrics, dwell times,
page transitions, recent-first session lookups and derived session status.

Per-session work stays inside the row (array functions over ``page_views``
and ``cart_contents``), so the only shuffle is the de-duplication on
session_id and the final aggregation key.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY, cart_size, pct, utc_date
from shoplens.functions.frames import ranked_top, top_n_per_key
from shoplens.operators.cleaning import COMPLETED, distinct_sessions

CONVERTED = "converted"
CHECKOUT_PAGES = ("checkout", "confirmation")

_CONTRIB = "array<struct<product_id:string,views:int,carts:int,purchases:bigint>>"


def product_daily_metrics(sessions: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Per product and session-start date: views, carts, purchases and conversion rate.

    views counts page views naming the product (repeats count); carts counts
    sessions holding it in the cart; purchases sums cart units of converted
    sessions (a null quantity counts 1).  ``already_distinct`` skips the
    de-duplication for a session table stored one row per session.  Both kinds of contribution come out
    of one generator per session and meet in a single partially-aggregated sum.
    """
    # Only product ids and cart units go through the de-duplication.
    cart = F.transform(F.map_entries("cart_contents"), lambda e: F.struct(e["key"].alias("key"), e["value"]["quantity"].alias("quantity")))
    s = sessions.select("session_id", utc_date("start_time").alias("date"), F.array_compact("page_views.product_id").alias("viewed"),
                        F.array_sort(cart).alias("cart"), (F.col("conversion_status") == F.lit(CONVERTED)).alias("converted"))
    if not already_distinct:
        s = distinct_sessions(s)
    converted = F.col("converted")
    views = F.transform(
        "viewed",
        lambda product: F.struct(product.alias("product_id"), F.lit(1).alias("views"), F.lit(0).alias("carts"),
                           F.lit(0).cast("long").alias("purchases")),
    )
    carts = F.transform(
        F.coalesce("cart", F.array().cast("array<struct<key:string,quantity:int>>")),
        lambda e: F.struct(
            e["key"].alias("product_id"), F.lit(0).alias("views"), F.lit(1).alias("carts"),
            F.when(converted, F.coalesce(e["quantity"], F.lit(1))).otherwise(F.lit(0)).cast("long").alias("purchases"),
        ),
    )
    contrib = s.select(
        "date", F.inline(F.concat(F.coalesce(views, F.array().cast(_CONTRIB)), carts)),
    )
    agg = contrib.groupBy("product_id", "date").agg(
        F.sum("views").cast("long").alias("views"),
        F.sum("carts").cast("long").alias("carts"),
        F.sum("purchases").cast("long").alias("purchases"),
    )
    return agg.withColumn("conversion_rate", pct("purchases", "views"))


def product_metric_history(metrics: DataFrame, product_id: str) -> DataFrame:
    """One product's daily metrics, oldest day first."""
    return (
        metrics.filter(F.col("product_id") == F.lit(product_id))
        .select("date", "views", "carts", "purchases", "conversion_rate")
        .orderBy("date")
    )


def product_performance(metrics: DataFrame, products: DataFrame) -> DataFrame:
    """Lifetime totals per catalogue product (0 without activity) and conversion rate."""
    totals = metrics.groupBy("product_id").agg(
        F.sum("views").alias("total_views"), F.sum("carts").alias("total_cart_adds"),
        F.sum("purchases").alias("total_purchases"),
    )
    p = products.select("product_id").join(totals, "product_id", "left")
    out = p.select(
        "product_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("total_views", "total_cart_adds", "total_purchases")],
    )
    return out.withColumn("conversion_rate", pct("total_purchases", "total_views"))


def page_dwell_times(sessions: DataFrame) -> DataFrame:
    """Whole seconds spent on each view: to the next view, the last one to session end.

    The next view is read by index inside the array, so no window is needed.
    """
    s = distinct_sessions(sessions.select(
        "session_id", "end_time", F.col("page_views.page_type").alias("pages"), F.col("page_views.timestamp").alias("times")))

    def secs(a, b):
        return F.when(a.isNotNull() & b.isNotNull(),
                      ((F.unix_micros(a) - F.unix_micros(b)) / F.lit(1000000)).cast("long"))

    views = F.transform(
        "pages",
        lambda page, i: F.struct(
            (i + 1).alias("position"),
            page.alias("page_type"),
            secs(F.when(i + 1 < F.size("times"), F.get("times", i + 1)).otherwise(F.col("end_time")),
                 F.get("times", i)).alias("dwell_seconds"),
        ),
    )
    return s.select("session_id", F.inline(views)).select(
        "session_id", F.col("position").cast("int").alias("position"), "page_type", "dwell_seconds"
    )


def page_transitions(sessions: DataFrame) -> DataFrame:
    """Measured entry shares and page-to-page transition probabilities.

    Transitions come from adjacent array elements; the share window runs over
    the small (from, to) count table, partitioned by from_page.
    """
    s = distinct_sessions(sessions.select("session_id", F.col("page_views.page_type").alias("pages")))
    pairs = F.transform(
        "pages",
        lambda page, i: F.struct(F.when(i > 0, F.get("pages", i - 1)).alias("from_page"), page.alias("to_page")),
    )
    counts = s.select(F.inline(pairs)).groupBy("from_page", "to_page").agg(F.count("*").alias("transitions"))
    w = Window.partitionBy("from_page")
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(w))


def _recent_order():
    return [F.desc("start_time"), F.asc("session_id")]


def recent_user_sessions(sessions: DataFrame, n: int = 5) -> DataFrame:
    """Each user's ``n`` newest sessions, ranked 1..n (ties by session_id).

    Ranking is skew-safe: each map task keeps at most n sessions per user
    before the shuffle, so a crawler-like account with a large share of all
    sessions reaches the final per-user window as a handful of rows.
    """
    s = distinct_sessions(
        sessions.filter(F.col("user_id").isNotNull()).select(
            "user_id", "session_id", "start_time", "duration_seconds", "conversion_status")
    )
    ranked = top_n_per_key(s, "user_id", _recent_order(), n, salt_col="session_id")
    return ranked.select("user_id", "rank", "session_id", "start_time", "duration_seconds", "conversion_status")


def user_sessions(sessions: DataFrame, user_id: str, limit: int | None = None) -> DataFrame:
    """One user's sessions newest first (ties by session_id), optionally the first ``limit``.

    The user filter is pushed into the scan, and on a table written with
    ``sources.files.write_clustered`` it also skips every file whose user
    range excludes the user.
    """
    s = distinct_sessions(sessions.filter(F.col("user_id") == F.lit(user_id)))
    s = s.orderBy(*_recent_order())
    return s.limit(limit) if limit is not None else s


def user_session_summary(sessions: DataFrame, k: int = 5) -> DataFrame:
    """Per user: distinct sessions and the ids of the ``k`` latest, newest first."""
    s = distinct_sessions(sessions.filter(F.col("user_id").isNotNull()).select("user_id", "session_id", "start_time"))
    totals = s.groupBy("user_id").agg(F.count("*").alias("total_sessions"))
    ranked = top_n_per_key(s, "user_id", _recent_order(), k, salt_col="session_id")
    recent = ranked.groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "session_id"))), lambda e: e["session_id"]).alias(
            "recent_sessions")
    )
    return totals.join(recent, "user_id").select("user_id", "total_sessions", "recent_sessions")


def preview_sessions(sessions: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` sessions in store key order: user (nulls first), newest start, id."""
    s = distinct_sessions(sessions.select("session_id", "user_id", "start_time"))
    return ranked_top(s, [F.asc_nulls_first("user_id"), F.desc("start_time"), F.asc("session_id")], n).select(
        "rank", "session_id", "user_id", "start_time"
    )


def classify_sessions(sessions: DataFrame, transactions: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Conversion status derived from cart, checkout pages and a linked completed order."""
    checkout = F.coalesce(F.exists("page_views", lambda v: v["page_type"].isin(*CHECKOUT_PAGES)), F.lit(False))
    s = distinct_sessions(sessions.select(
        "session_id", (cart_size("cart_contents") > 0).alias("has_cart"), checkout.alias("reached_checkout"),
        "conversion_status"))
    linked = (
        transactions.filter((F.col("status") == F.lit(status)) & F.col("session_id").isNotNull())
        .select(F.col("session_id").alias("_sid"))
        .distinct()
    )
    j = s.join(linked, s["session_id"] == linked["_sid"], "left")
    has_cart, checkout, has_order = F.col("has_cart"), F.col("reached_checkout"), F.col("_sid").isNotNull()
    return j.select(
        "session_id",
        "has_cart",
        "reached_checkout",
        has_order.alias("has_order"),
        F.when(has_cart & checkout & has_order, F.lit("converted"))
        .when(has_cart, F.lit("abandoned"))
        .otherwise(F.lit("browsed")).alias("derived_status"),
        F.col("conversion_status").alias("stored_status"),
    )


def price_orders(sessions: DataFrame, discount_rate: float = 0.0) -> DataFrame:
    """Price the cart of each converted session: lines, units, subtotal, discount, total."""
    s = distinct_sessions(sessions.select("session_id", "conversion_status", "cart_contents"))
    s = s.filter((F.col("conversion_status") == F.lit(CONVERTED)) & (cart_size("cart_contents") > 0))
    entries = F.map_values("cart_contents")

    def qty(e):
        return F.coalesce(e["quantity"], F.lit(1))

    units = F.aggregate(entries, F.lit(0).cast("long"), lambda acc, e: acc + qty(e))
    subtotal = F.aggregate(entries, F.lit(0).cast("decimal(38,2)"), lambda acc, e: acc + qty(e) * e["price"])
    rate = F.lit(Decimal(str(discount_rate))).cast("decimal(10,6)")
    out = s.select(
        "session_id", F.size(entries).cast("int").alias("line_count"), units.alias("units"),
        subtotal.cast(MONEY).alias("subtotal"),
    )
    out = out.withColumn("discount", F.round(F.col("subtotal") * rate, 2).cast(MONEY))
    return out.withColumn("total", (F.col("subtotal") - F.col("discount")).cast(MONEY))


def approx_daily_visitors(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per start date: estimated distinct users (HyperLogLog++) and exact distinct sessions."""
    s = sessions.filter(F.col("user_id").isNotNull()).select(
        utc_date("start_time").alias("date"), "user_id", "session_id").distinct()
    return s.groupBy("date").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_visitors"),
        F.count("*").alias("sessions"),
    )


def referrer_funnel(sessions: DataFrame) -> DataFrame:
    """Per referrer (null read as 'direct'): sessions, sessions with a cart, sessions
    stored as converted, and the two rates between the stages."""
    s = distinct_sessions(sessions.select(
        "session_id", "referrer", (cart_size("cart_contents") > 0).alias("_cart"), "conversion_status"))
    per = s.select(
        F.coalesce(F.col("referrer"), F.lit("direct")).alias("referrer"),
        "_cart",
        (F.col("conversion_status") == F.lit(CONVERTED)).alias("_conv"),
    )
    agg = per.groupBy("referrer").agg(
        F.count("*").alias("sessions"), F.count_if("_cart").alias("cart_sessions"),
        F.count_if("_conv").alias("converted_sessions"))
    return agg.select(
        "referrer", "sessions", "cart_sessions", "converted_sessions",
        pct("cart_sessions", "sessions").alias("view_to_cart_rate"),
        pct("converted_sessions", "cart_sessions").alias("cart_to_conversion_rate"),
    )
