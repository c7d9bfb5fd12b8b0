"""Batch plans over the app tracker feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import tracker as E
from shoplens.sources import tables as T


def assemble_sessions(spark: SparkSession, root: str) -> DataFrame:
    return E.assemble_sessions(T.page_events(spark, root))


def build_carts(spark: SparkSession, root: str) -> DataFrame:
    return E.build_carts(T.page_events(spark, root))


def approx_top_viewed_products(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return E.approx_top_viewed_products(T.page_events(spark, root), k)


_EVENTS = "WITH e AS (SELECT DISTINCT ON (event_id) * FROM page_events)\n"

BUILD_CARTS_SQL = _EVENTS + """
SELECT session_key, product_id, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS quantity,
       arg_min(price, (event_time, event_id)) AS price
FROM e WHERE event_type = 'add_to_cart' AND session_key IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL HAVING sum(coalesce(quantity, 0)) <> 0
"""

ASSEMBLE_SESSIONS_SQL = _EVENTS + """
, k AS (SELECT *, lower(trim(page_type)) AS pt FROM e WHERE session_key IS NOT NULL),
vp AS (SELECT session_key, list(product_id ORDER BY t0, id0) AS viewed_products FROM (
         SELECT session_key, product_id, min(event_time) AS t0, arg_min(event_id, (event_time, event_id)) AS id0
         FROM k WHERE event_type = 'page_view' AND pt = 'product_detail' AND product_id IS NOT NULL
         GROUP BY ALL) GROUP BY session_key),
ss AS (
  SELECT session_key, max(user_id) AS user_id, min(event_time) AS start_time, max(event_time) AS end_time,
         CAST(trunc((epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000000) AS BIGINT) AS duration_seconds,
         coalesce(list({'timestamp': event_time, 'page_type': pt, 'product_id': product_id, 'category_id': category_id}
                   ORDER BY event_time, event_id) FILTER (WHERE event_type = 'page_view'), []) AS page_views
  FROM k GROUP BY session_key
)
SELECT ss.*, coalesce(vp.viewed_products, []) AS viewed_products FROM ss LEFT JOIN vp USING (session_key)
"""
