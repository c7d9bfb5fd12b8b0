"""Streaming plans over the stored tracker feed: each runs its stream to the
end of the available files (a restartable ``availableNow`` run) in a fresh
folder below the shared folder and returns the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import new_run_dir
from shoplens.sources import storage
from shoplens.sources import tables as T
from shoplens.streaming import reminders
from shoplens.streaming import tracker as ST


def _feed(spark: SparkSession, root: str) -> ST.FeedSource:
    """The stored feed as a file stream: a table folder is streamed file by file;
    a single-file table is picked out of its parent folder by name."""
    path = T.table_path(root, T.PAGE_EVENTS)
    if storage.is_dir(spark, path):
        return ST.FeedSource(path, "*.parquet")
    return ST.FeedSource(root.rstrip("/"), f"{T.PAGE_EVENTS}.parquet")


def stream_dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    return ST.dedupe_events(spark, _feed(spark, root), new_run_dir(spark, "stream_dedupe"))


def stream_sessionize_events(spark: SparkSession, root: str) -> DataFrame:
    return ST.sessionize(spark, _feed(spark, root), new_run_dir(spark, "stream_sessions"))


def stream_product_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ST.product_daily_metrics(spark, _feed(spark, root), new_run_dir(spark, "stream_metrics"))


def stream_funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    return ST.visit_funnel(spark, _feed(spark, root), new_run_dir(spark, "stream_funnel"))


def stream_late_events(spark: SparkSession, root: str) -> DataFrame:
    return ST.late_events(spark, _feed(spark, root), new_run_dir(spark, "stream_late"))


def stream_cart_reminders(spark: SparkSession, root: str) -> DataFrame:
    """Visits that leave products in the cart without an order after them."""
    return reminders.cart_reminders(spark, _feed(spark, root), new_run_dir(spark, "stream_reminders"))


_EVENTS = "WITH e AS (SELECT DISTINCT ON (event_id) * FROM page_events)\n"

STREAM_DEDUPE_EVENTS_SQL = _EVENTS + """
SELECT event_id, session_key, user_id, event_time, received_at, event_type, page_type, product_id FROM e
"""

STREAM_LATE_EVENTS_SQL = _EVENTS + """
, l AS (SELECT event_id, event_time, received_at,
               CAST(trunc((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lateness_seconds
        FROM e)
SELECT *, CASE WHEN lateness_seconds > 3600 THEN 'late' ELSE 'ahead' END AS kind
FROM l WHERE lateness_seconds > 3600 OR lateness_seconds < 0
"""

STREAM_PRODUCT_DAILY_METRICS_SQL = _EVENTS + """
SELECT product_id, CAST(timezone('UTC', event_time) AS DATE) AS date,
       count(*) FILTER (WHERE event_type = 'page_view') AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
       CAST(coalesce(sum(CASE WHEN event_type = 'add_to_cart' THEN coalesce(quantity, 0) ELSE 0 END), 0) AS BIGINT)
         AS units_added
FROM e WHERE product_id IS NOT NULL GROUP BY ALL
"""

STREAM_FUNNEL_COUNTS_SQL = _EVENTS + """
, v AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS date, session_key,
               bool_or(event_type = 'add_to_cart') AS cart,
               bool_or(event_type = 'page_view' AND lower(trim(page_type)) = 'checkout') AS checkout,
               bool_or(event_type = 'page_view' AND lower(trim(page_type)) = 'confirmation') AS confirmation
        FROM e WHERE session_key IS NOT NULL GROUP BY ALL)
SELECT date, count(*) AS active_visits, count(*) FILTER (WHERE cart) AS cart_visits,
       count(*) FILTER (WHERE checkout) AS checkout_visits, count(*) FILTER (WHERE confirmation) AS confirmation_visits
FROM v GROUP BY date
"""

STREAM_SESSIONIZE_EVENTS_SQL = _EVENTS + """
, g AS (SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER w) AS gap
        FROM e WHERE session_key IS NOT NULL WINDOW w AS (PARTITION BY session_key ORDER BY event_time, event_id)),
n AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY session_key ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS session_no
      FROM g)
SELECT session_key, CAST(session_no AS INTEGER) AS session_no, max(user_id) AS user_id,
       min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS event_count,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds
FROM n GROUP BY session_key, session_no
"""

STREAM_CART_REMINDERS_SQL = _EVENTS + """
, k AS (SELECT * FROM e WHERE session_key IS NOT NULL),
c AS (SELECT session_key, max(event_time) AS ordered FROM k
      WHERE event_type = 'page_view' AND lower(trim(page_type)) = 'confirmation' GROUP BY session_key),
u AS (SELECT session_key, arg_max(user_id, (event_time, event_id)) AS user_id FROM k WHERE user_id IS NOT NULL GROUP BY session_key)
SELECT session_key, any_value(u.user_id) AS user_id, max(event_time) AS last_add_time, count(DISTINCT product_id) AS products,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(quantity * coalesce(price, 0)) AS DECIMAL(18,2)) AS cart_value
FROM k LEFT JOIN c USING (session_key) LEFT JOIN u USING (session_key)
WHERE event_type = 'add_to_cart' AND quantity > 0 AND (ordered IS NULL OR event_time > ordered)
GROUP BY session_key
"""
