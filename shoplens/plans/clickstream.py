"""Clickstream plans over the web session store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cells
from shoplens.operators import clickstream as K
from shoplens.operators import journeys
from shoplens.sources import tables as T


def product_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return K.product_daily_metrics(T.sessions(spark, root))


def product_metric_history(spark: SparkSession, root: str, product_id: str = "prod_00000000") -> DataFrame:
    return K.product_metric_history(product_daily_metrics(spark, root), product_id)


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    return K.product_performance(product_daily_metrics(spark, root), T.products(spark, root))


def page_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    return K.page_dwell_times(T.sessions(spark, root))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    return K.page_transitions(T.sessions(spark, root))


def recent_user_sessions(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return K.recent_user_sessions(T.sessions(spark, root), n)


def user_session_summary(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return K.user_session_summary(T.sessions(spark, root), k)


def preview_sessions(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return K.preview_sessions(T.sessions(spark, root), n)


def classify_sessions(spark: SparkSession, root: str) -> DataFrame:
    return K.classify_sessions(T.sessions(spark, root), T.transactions(spark, root))


def price_orders(spark: SparkSession, root: str, discount_rate: float = 0.0) -> DataFrame:
    return K.price_orders(T.sessions(spark, root), discount_rate)


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    return K.approx_daily_visitors(T.sessions(spark, root))


def referrer_funnel(spark: SparkSession, root: str) -> DataFrame:
    return K.referrer_funnel(T.sessions(spark, root))


def sessions_to_cells(spark: SparkSession, root: str) -> DataFrame:
    return cells.sessions_to_cells(T.sessions(spark, root))


def upsert_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells of every session merged in ascending session_id write order."""
    return cells.upsert_cells(sessions_to_cells(spark, root), "session_id")


def product_metrics_to_cells(spark: SparkSession, root: str) -> DataFrame:
    return cells.product_metrics_to_cells(product_daily_metrics(spark, root))


def purchase_journey(spark: SparkSession, root: str) -> DataFrame:
    return journeys.purchase_journey(T.transactions(spark, root), T.sessions(spark, root))


def unmatched_session_orders(spark: SparkSession, root: str) -> DataFrame:
    return journeys.unmatched_session_orders(T.transactions(spark, root), T.sessions(spark, root))


_SESSIONS = "WITH s AS (SELECT DISTINCT ON (session_id) * FROM web_sessions)\n"

PRODUCT_DAILY_METRICS_SQL = _SESSIONS + """
, v AS (SELECT CAST(timezone('UTC', start_time) AS DATE) AS date, unnest(page_views).product_id AS product_id,
               1 AS views, 0 AS carts, 0 AS purchases FROM s),
c AS (SELECT CAST(timezone('UTC', start_time) AS DATE) AS date, unnest(map_keys(cart_contents)) AS product_id,
             0 AS views, 1 AS carts,
             CASE WHEN conversion_status = 'converted' THEN coalesce(unnest(map_values(cart_contents)).quantity, 1)
                  ELSE 0 END AS purchases FROM s WHERE cart_contents IS NOT NULL),
a AS (SELECT product_id, date, CAST(sum(views) AS BIGINT) AS views, CAST(sum(carts) AS BIGINT) AS carts,
             CAST(sum(purchases) AS BIGINT) AS purchases
      FROM (SELECT * FROM v WHERE product_id IS NOT NULL UNION ALL SELECT * FROM c) GROUP BY ALL)
SELECT *, CASE WHEN views > 0 THEN CAST((CAST(purchases AS HUGEINT) * 20000 + views) // (2 * views) AS DOUBLE) / 100
               ELSE 0.0 END AS conversion_rate FROM a
"""

PRODUCT_METRIC_HISTORY_SQL = "WITH m AS (" + PRODUCT_DAILY_METRICS_SQL + """)
SELECT date, views, carts, purchases, conversion_rate FROM m WHERE product_id = 'prod_00000000' ORDER BY date
"""

PRODUCT_PERFORMANCE_SQL = "WITH m AS (" + PRODUCT_DAILY_METRICS_SQL + """),
t AS (SELECT product_id, sum(views) AS v, sum(carts) AS c, sum(purchases) AS p FROM m GROUP BY 1)
SELECT p.product_id, CAST(coalesce(v, 0) AS BIGINT) AS total_views, CAST(coalesce(c, 0) AS BIGINT) AS total_cart_adds,
       CAST(coalesce(t.p, 0) AS BIGINT) AS total_purchases,
       CASE WHEN coalesce(v, 0) > 0 THEN CAST((CAST(t.p AS HUGEINT) * 20000 + v) // (2 * v) AS DOUBLE) / 100 ELSE 0.0 END
         AS conversion_rate
FROM shop_products p LEFT JOIN t USING (product_id)
"""

PAGE_DWELL_TIMES_SQL = _SESSIONS + """
, v AS (SELECT session_id, end_time, page_views, generate_subscripts(page_views, 1) AS position FROM s)
SELECT session_id, CAST(position AS INTEGER) AS position, page_views[position].page_type AS page_type,
       CAST(trunc((epoch_us(CASE WHEN position < len(page_views) THEN page_views[position + 1].timestamp
                                 ELSE end_time END) - epoch_us(page_views[position].timestamp)) / 1000000) AS BIGINT)
         AS dwell_seconds
FROM v
"""

PAGE_TRANSITIONS_SQL = _SESSIONS + """
, v AS (SELECT page_views, generate_subscripts(page_views, 1) AS i FROM s),
t AS (SELECT CASE WHEN i > 1 THEN page_views[i - 1].page_type END AS from_page, page_views[i].page_type AS to_page,
             count(*) AS transitions FROM v GROUP BY ALL)
SELECT from_page, to_page, transitions, transitions / sum(transitions) OVER (PARTITION BY from_page) AS share FROM t
"""

RECENT_USER_SESSIONS_SQL = _SESSIONS + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, session_id, start_time, duration_seconds, conversion_status FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_time DESC, session_id) AS rank
  FROM s WHERE user_id IS NOT NULL) WHERE rank <= 5
"""

USER_SESSION_SUMMARY_SQL = _SESSIONS + """
SELECT user_id, count(*) AS total_sessions,
       list(session_id ORDER BY start_time DESC, session_id)[1:5] AS recent_sessions
FROM s WHERE user_id IS NOT NULL GROUP BY user_id
"""

PREVIEW_SESSIONS_SQL = _SESSIONS + """
SELECT CAST(row_number() OVER (ORDER BY user_id ASC NULLS FIRST, start_time DESC, session_id) AS INTEGER) AS rank,
       session_id, user_id, start_time
FROM s ORDER BY user_id ASC NULLS FIRST, start_time DESC, session_id LIMIT 10
"""

CLASSIFY_SESSIONS_SQL = _SESSIONS + """
, o AS (SELECT DISTINCT session_id FROM shop_transactions WHERE status = 'completed' AND session_id IS NOT NULL),
f AS (SELECT s.session_id, coalesce(cardinality(s.cart_contents), 0) > 0 AS has_cart,
             coalesce(len(list_filter(s.page_views, lambda v: v.page_type IN ('checkout', 'confirmation'))) > 0, false)
               AS reached_checkout,
             o.session_id IS NOT NULL AS has_order, s.conversion_status AS stored_status
      FROM s LEFT JOIN o USING (session_id))
SELECT session_id, has_cart, reached_checkout, has_order,
       CASE WHEN has_cart AND reached_checkout AND has_order THEN 'converted' WHEN has_cart THEN 'abandoned'
            ELSE 'browsed' END AS derived_status, stored_status
FROM f
"""

PRICE_ORDERS_SQL = _SESSIONS + """
, e AS (SELECT session_id, unnest(map_values(cart_contents)) AS v FROM s
        WHERE conversion_status = 'converted' AND coalesce(cardinality(cart_contents), 0) > 0)
SELECT session_id, CAST(count(*) AS INTEGER) AS line_count, CAST(sum(coalesce(v.quantity, 1)) AS BIGINT) AS units,
       CAST(sum(coalesce(v.quantity, 1) * v.price) AS DECIMAL(18,2)) AS subtotal,
       CAST(0 AS DECIMAL(18,2)) AS discount,
       CAST(sum(coalesce(v.quantity, 1) * v.price) AS DECIMAL(18,2)) AS total
FROM e GROUP BY session_id
"""

UNMATCHED_SESSION_ORDERS_SQL = """
SELECT DISTINCT t.transaction_id, t.session_id, t.user_id, t.status FROM shop_transactions t
WHERE t.session_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM web_sessions s WHERE s.session_id = t.session_id AND s.user_id = t.user_id)
"""

PURCHASE_JOURNEY_SQL = _SESSIONS + """
, o AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions
        WHERE session_id IS NOT NULL AND user_id IS NOT NULL),
j AS (SELECT o.transaction_id, o.session_id, o.user_id, o.total, CAST(len(o.items) AS INTEGER) AS items_purchased,
             s.page_views, s.cart_contents
      FROM o JOIN s ON o.session_id = s.session_id AND o.user_id = s.user_id),
c AS (SELECT *, CASE WHEN coalesce(cardinality(cart_contents), 0) = 0 THEN 'empty' ELSE
        array_to_string(list_transform(list_sort(map_entries(cart_contents), 'ASC'),
          lambda e: e.key || ' x' || coalesce(CAST(e.value.quantity AS VARCHAR), '?')), ', ') END AS cart_text FROM j),
v AS (SELECT *, generate_subscripts(page_views, 1) AS pos FROM c),
r AS (SELECT *, page_views[pos] AS pv,
             row_number() OVER (PARTITION BY transaction_id ORDER BY page_views[pos].timestamp, pos) AS step FROM v)
SELECT transaction_id, CAST(step AS INTEGER) AS step, session_id, user_id, total, items_purchased,
       pv.timestamp AS view_time, pv.page_type AS page_type,
       CASE WHEN pv.product_id IS NOT NULL THEN 'product=' || pv.product_id
            WHEN pv.category_id IS NOT NULL THEN 'category=' || pv.category_id
            WHEN pv.page_type IN ('cart', 'checkout', 'confirmation') THEN 'cart=[' || cart_text || ']'
            ELSE '-' END AS context
FROM r
"""

PRODUCT_METRICS_TO_CELLS_SQL = "WITH m AS (" + PRODUCT_DAILY_METRICS_SQL + """)
SELECT product_id || '|' || strftime(date, '%Y%m%d') AS row_key, 'daily' AS family, q AS qualifier, v AS value
FROM m, LATERAL (VALUES ('views', CAST(views AS VARCHAR)), ('carts', CAST(carts AS VARCHAR)),
                        ('purchases', CAST(purchases AS VARCHAR)), ('conversion_rate', CAST(conversion_rate AS VARCHAR)))
     x(q, v)
"""

REFERRER_FUNNEL_SQL = _SESSIONS + """
, a AS (SELECT coalesce(referrer, 'direct') AS referrer, count(*) AS sessions,
               count(*) FILTER (WHERE coalesce(cardinality(cart_contents), 0) > 0) AS cart_sessions,
               count(*) FILTER (WHERE conversion_status = 'converted') AS converted_sessions
        FROM s GROUP BY 1)
SELECT referrer, sessions, cart_sessions, converted_sessions,
       CAST((CAST(cart_sessions AS HUGEINT) * 20000 + sessions) // (2 * sessions) AS DOUBLE) / 100
         AS view_to_cart_rate,
       CASE WHEN cart_sessions > 0
            THEN CAST((CAST(converted_sessions AS HUGEINT) * 20000 + cart_sessions) // (2 * cart_sessions) AS DOUBLE) / 100
            ELSE 0.0 END AS cart_to_conversion_rate
FROM a
"""

SESSIONS_TO_CELLS_SQL = _SESSIONS + """
, k AS (SELECT *, coalesce(user_id, '') || '|' || CAST(9223372036854775807 - epoch_ms(start_time) AS VARCHAR) AS row_key
        FROM s),
fixed AS (
  SELECT session_id, row_key, f.family, f.qualifier, f.value
  FROM k, LATERAL (VALUES
    ('session', 'session_id', coalesce(session_id, '')),
    ('session', 'duration_seconds', coalesce(CAST(duration_seconds AS VARCHAR), '')),
    ('session', 'conversion_status', coalesce(conversion_status, '')),
    ('session', 'referrer', coalesce(referrer, 'direct')),
    ('session', 'start_time', coalesce(strftime(timezone('UTC', start_time), '%Y-%m-%dT%H:%M:%S'), '')),
    ('session', 'end_time', coalesce(strftime(timezone('UTC', end_time), '%Y-%m-%dT%H:%M:%S'), '')),
    ('geo', 'city', coalesce(geo_data.city, '')), ('geo', 'state', coalesce(geo_data.state, '')),
    ('geo', 'country', coalesce(geo_data.country, '')), ('geo', 'ip_address', coalesce(geo_data.ip_address, '')),
    ('device', 'type', coalesce(device_profile.type, '')), ('device', 'os', coalesce(device_profile.os, '')),
    ('device', 'browser', coalesce(device_profile.browser, ''))) f(family, qualifier, value)
),
pv AS (
  SELECT session_id, row_key, page_views[i] AS v, i - 1 AS pos
  FROM (SELECT session_id, row_key, page_views, generate_subscripts(page_views, 1) AS i FROM k)
),
views AS (
  SELECT session_id, row_key, 'activity' AS family,
         'pv_' || CAST(9223372036854775807 - epoch_ms(v.timestamp) AS VARCHAR) || '_' || v.page_type || '_'
           || lpad(CAST(pos AS VARCHAR), CAST(greatest(3, length(CAST(pos AS VARCHAR))) AS INTEGER), '0') AS qualifier,
         CAST(to_json({'duration': v.view_duration, 'product_id': v.product_id, 'category_id': v.category_id})
              AS VARCHAR) AS value
  FROM pv
),
carts AS (
  SELECT session_id, row_key, 'activity' AS family, 'cart_' || e.key AS qualifier,
         CAST(to_json({'quantity': e.value.quantity, 'price': e.value.price}) AS VARCHAR) AS value
  FROM (SELECT session_id, row_key, unnest(map_entries(cart_contents)) AS e FROM k WHERE cart_contents IS NOT NULL)
)
SELECT * FROM fixed UNION ALL SELECT * FROM views UNION ALL SELECT * FROM carts
"""

UPSERT_CELLS_SQL = "WITH c AS (" + SESSIONS_TO_CELLS_SQL + """)
SELECT row_key, family, qualifier, arg_max(value, session_id) AS value FROM c GROUP BY ALL
"""
