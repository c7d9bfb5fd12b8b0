"""Customer value plans: lifetime summary, thresholds, tags, segments, user documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import customers as C
from shoplens.operators import clickstream, reports
from shoplens.sources import tables as T


def user_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    return C.user_lifetime_summary(T.transactions(spark, root))


def segmentation_thresholds(spark: SparkSession, root: str) -> DataFrame:
    return C.segmentation_thresholds(user_lifetime_summary(spark, root))


def segmentation_tags(spark: SparkSession, root: str) -> DataFrame:
    summary = user_lifetime_summary(spark, root)
    return C.segmentation_tags(summary, C.segmentation_thresholds(summary))


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return C.segment_summary(segmentation_tags(spark, root))


def user_documents(spark: SparkSession, root: str) -> DataFrame:
    summary = user_lifetime_summary(spark, root)
    tags = C.segmentation_tags(summary, C.segmentation_thresholds(summary))
    return C.user_documents(T.users(spark, root), summary, tags)


def full_user_documents(spark: SparkSession, root: str) -> DataFrame:
    """User documents with place, dates, preferred category and latest sessions."""
    summary = user_lifetime_summary(spark, root)
    return C.full_user_documents(
        T.users(spark, root), summary, C.segmentation_tags(summary, C.segmentation_thresholds(summary)),
        preferred_category(spark, root), clickstream.user_session_summary(T.sessions(spark, root)))


def users_with_tag(spark: SparkSession, root: str, tag: str | None = "high_value") -> DataFrame:
    return C.users_with_tag(user_documents(spark, root), tag)


def preferred_category(spark: SparkSession, root: str) -> DataFrame:
    return C.preferred_category(T.transactions(spark, root), T.products(spark, root), T.categories(spark, root))


def approx_segmentation_thresholds(spark: SparkSession, root: str) -> DataFrame:
    return C.approx_segmentation_thresholds(user_lifetime_summary(spark, root))


def report_labels(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_labels(segment_summary(spark, root))


_BUYERS = """
WITH o AS (
  SELECT DISTINCT transaction_id, user_id, total, "timestamp" FROM shop_transactions
  WHERE status = 'completed' AND user_id IS NOT NULL AND transaction_id IS NOT NULL
),
b AS (
  SELECT user_id, CAST(sum(total) AS DECIMAL(18,2)) AS total_spent, count(*) AS transaction_count,
         min("timestamp") AS first_purchase, max("timestamp") AS last_purchase,
         CAST(sum(total) AS DOUBLE) / count(*) AS avg_order_value
  FROM o GROUP BY user_id
),
r AS (
  SELECT total_spent, transaction_count,
         row_number() OVER (ORDER BY total_spent) - 1 AS sp, row_number() OVER (ORDER BY transaction_count) - 1 AS cp,
         count(*) OVER () AS n
  FROM b
),
t AS (
  SELECT coalesce(max(CASE WHEN sp = least(floor(n * 0.8), n - 1) THEN total_spent END), 0) AS spend_p80,
         coalesce(max(CASE WHEN sp = least(floor(n * 0.4), n - 1) THEN total_spent END), 0) AS spend_p40,
         coalesce(max(CASE WHEN cp = least(floor(n * 0.8), n - 1) THEN transaction_count END), 0) AS count_p80,
         coalesce(max(CASE WHEN cp = least(floor(n * 0.4), n - 1) THEN transaction_count END), 0) AS count_p40
  FROM r
),
g AS (
  SELECT b.*,
    CASE WHEN total_spent >= spend_p80 THEN 'high_value' WHEN total_spent >= spend_p40 THEN 'medium_value'
         WHEN total_spent > 0 THEN 'low_value' END AS value_tag,
    CASE WHEN transaction_count >= count_p80 THEN 'frequent_buyer' WHEN transaction_count >= count_p40 THEN 'regular_buyer'
         WHEN transaction_count > 0 THEN 'new_buyer' END AS frequency_tag
  FROM b, t
)
"""

USER_LIFETIME_SUMMARY_SQL = _BUYERS + "SELECT * FROM b"

SEGMENTATION_THRESHOLDS_SQL = _BUYERS + """
SELECT CAST(spend_p80 AS DECIMAL(18,2)) AS spend_p80, CAST(spend_p40 AS DECIMAL(18,2)) AS spend_p40,
       CAST(count_p80 AS BIGINT) AS count_p80, CAST(count_p40 AS BIGINT) AS count_p40 FROM t
"""

SEGMENTATION_TAGS_SQL = _BUYERS + """
SELECT user_id, total_spent, transaction_count, value_tag, frequency_tag,
       list_filter([value_tag, frequency_tag], lambda x: x IS NOT NULL) AS tags
FROM g
"""

SEGMENT_SUMMARY_SQL = _BUYERS + """
, x AS (SELECT value_tag AS tag, total_spent FROM g WHERE value_tag IS NOT NULL
        UNION ALL SELECT frequency_tag, total_spent FROM g WHERE frequency_tag IS NOT NULL)
SELECT tag, count(*) AS user_count, avg(CAST(total_spent AS DOUBLE)) AS avg_spend FROM x GROUP BY tag
ORDER BY user_count DESC, tag
"""

USER_DOCUMENTS_SQL = _BUYERS + """
SELECT u.user_id, coalesce(g.total_spent, CAST(0 AS DECIMAL(18,2))) AS total_spent,
       coalesce(g.transaction_count, 0) AS transaction_count, coalesce(g.avg_order_value, 0.0) AS avg_order_value,
       g.first_purchase, g.last_purchase,
       coalesce(list_filter([g.value_tag, g.frequency_tag], lambda x: x IS NOT NULL), []) AS segmentation_tags
FROM shop_users u LEFT JOIN g USING (user_id)
"""

USERS_WITH_TAG_SQL = _BUYERS + """
SELECT u.user_id, g.total_spent, list_filter([g.value_tag, g.frequency_tag], lambda x: x IS NOT NULL) AS segmentation_tags
FROM shop_users u JOIN g USING (user_id) WHERE g.value_tag = 'high_value'
"""

REPORT_LABELS_SQL = _BUYERS + """
, x AS (SELECT value_tag AS tag, total_spent FROM g WHERE value_tag IS NOT NULL
        UNION ALL SELECT frequency_tag, total_spent FROM g WHERE frequency_tag IS NOT NULL)
SELECT tag, list_aggr(list_transform(string_split(tag, '_'), lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', ' ')
       AS segment_title, count(*) AS user_count, avg(CAST(total_spent AS DOUBLE)) AS avg_spend
FROM x GROUP BY tag
"""

PREFERRED_CATEGORY_SQL = """
WITH o AS (
  SELECT DISTINCT ON (transaction_id) transaction_id, user_id, items FROM shop_transactions
  WHERE status = 'completed' AND user_id IS NOT NULL
),
l AS (SELECT user_id, unnest(items).product_id AS product_id FROM o),
c AS (
  SELECT l.user_id, p.category_id, c.name AS category_name, count(*) AS line_count
  FROM l JOIN shop_products p ON l.product_id = p.product_id JOIN shop_categories c ON p.category_id = c.category_id
  GROUP BY ALL
)
SELECT user_id, category_id, category_name, line_count FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_count DESC, category_name, category_id) AS rn FROM c
) WHERE rn = 1
"""
