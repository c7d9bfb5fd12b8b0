"""Co-view affinity plans and conversion funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import affinity as A
from shoplens.operators import funnel, reports
from shoplens.session import new_run_dir
from shoplens.sources import storage
from shoplens.sources import tables as T


def multi_product_views(spark: SparkSession, root: str) -> DataFrame:
    return A.multi_product_views(T.sessions(spark, root))


def coview_pairs(spark: SparkSession, root: str) -> DataFrame:
    return A.coview_pairs(T.sessions(spark, root))


def product_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return A.product_cooccurrence(T.sessions(spark, root))


def top_product_pairs(spark: SparkSession, root: str, k: int = A.TOP_PAIRS) -> DataFrame:
    return A.top_product_pairs(product_cooccurrence(spark, root), k)


def affinity_baseline(spark: SparkSession, root: str) -> DataFrame:
    return A.affinity_baseline(T.sessions(spark, root))


def _shared_counts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Each session's products, and the pair counts from them, both worked out once."""
    run = new_run_dir(spark, "affinity")
    products = storage.computed_once(A.session_products(T.sessions(spark, root)), f"{run}/session_products")
    return products, storage.computed_once(A.cooccurrence_of(products), f"{run}/pairs")


def affinity_lift(spark: SparkSession, root: str) -> DataFrame:
    return A.lift_of(*_shared_counts(spark, root))


def affinity_poisson_check(spark: SparkSession, root: str) -> DataFrame:
    products, pairs = _shared_counts(spark, root)
    return A.affinity_poisson_check(A.baseline_of(products, pairs), pairs)


def label_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    return reports.label_product_pairs(top_product_pairs(spark, root), T.products(spark, root))


def integrated_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.conversion_funnel(T.sessions(spark, root), T.transactions(spark, root))


def attributed_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.attributed_funnel(T.sessions(spark, root), T.transactions(spark, root))


_SP = """
WITH s AS (SELECT DISTINCT ON (session_id) session_id, viewed_products FROM web_sessions),
sp AS (SELECT session_id, list_sort(list_distinct(list_filter(viewed_products, lambda x: x IS NOT NULL))) AS products FROM s),
m AS (SELECT session_id, products FROM sp WHERE len(products) >= 2),
mv AS (SELECT session_id, unnest(products) AS product_id FROM m),
pairs AS (SELECT a.session_id, a.product_id AS product_a, b.product_id AS product_b
          FROM mv a JOIN mv b ON a.session_id = b.session_id AND a.product_id < b.product_id),
co AS (SELECT product_a, product_b, count(*) AS co_occurrence_count FROM pairs GROUP BY ALL),
base AS (
  SELECT (SELECT count(DISTINCT product_id) FROM mv) AS distinct_products,
         (SELECT count(*) FROM pairs) AS total_pair_instances,
         CAST((SELECT count(DISTINCT product_id) FROM mv) * ((SELECT count(DISTINCT product_id) FROM mv) - 1) / 2 AS BIGINT)
           AS possible_pairs,
         (SELECT coalesce(max(co_occurrence_count), 0) FROM co) AS observed_max_count
)
"""

MULTI_PRODUCT_VIEWS_SQL = _SP + "SELECT session_id, product_id FROM mv"

COVIEW_PAIRS_SQL = _SP + "SELECT * FROM pairs"

PRODUCT_COOCCURRENCE_SQL = _SP + "SELECT * FROM co"

TOP_PRODUCT_PAIRS_SQL = _SP + """
SELECT CAST(row_number() OVER (ORDER BY co_occurrence_count DESC, product_a, product_b) AS INTEGER) AS rank,
       product_a, product_b, co_occurrence_count
FROM co ORDER BY co_occurrence_count DESC, product_a, product_b LIMIT 5
"""

AFFINITY_BASELINE_SQL = _SP + """
SELECT distinct_products, total_pair_instances, possible_pairs,
       CASE WHEN possible_pairs > 0 THEN total_pair_instances / possible_pairs ELSE 0.0 END AS expected_count_per_pair,
       observed_max_count
FROM base
"""

AFFINITY_LIFT_SQL = _SP + """
, n AS (SELECT product_id, count(*) AS c FROM mv GROUP BY 1)
SELECT co.product_a, co.product_b, co.co_occurrence_count, na.c AS count_a, nb.c AS count_b,
       co.co_occurrence_count * (SELECT count(*) FROM m) / (na.c * nb.c) AS lift,
       log2(co.co_occurrence_count * (SELECT count(*) FROM m) / (na.c * nb.c)) AS pmi
FROM co JOIN n na ON co.product_a = na.product_id JOIN n nb ON co.product_b = nb.product_id
"""

AFFINITY_POISSON_CHECK_SQL = _SP + """
, b AS (SELECT *, CASE WHEN possible_pairs > 0 THEN total_pair_instances / possible_pairs ELSE 0.0 END AS mu FROM base),
h AS (SELECT co_occurrence_count AS c, count(*) AS k FROM co GROUP BY 1),
g AS (SELECT b.*, range AS c FROM b, range(0, b.observed_max_count + 1) WHERE b.possible_pairs > 0)
SELECT CAST(g.c AS BIGINT) AS count,
       CAST(CASE WHEN g.c = 0 THEN g.possible_pairs - (SELECT count(*) FROM co) ELSE coalesce(h.k, 0) END AS BIGINT)
         AS observed_pairs,
       CASE WHEN g.mu > 0 THEN g.possible_pairs * exp(-g.mu + g.c * ln(g.mu) - lgamma(g.c + 1))
            WHEN g.c = 0 THEN g.possible_pairs ELSE 0.0 END AS expected_pairs
FROM g LEFT JOIN h ON g.c = h.c
"""

LABEL_PRODUCT_PAIRS_SQL = _SP + """
, top AS (SELECT row_number() OVER (ORDER BY co_occurrence_count DESC, product_a, product_b) AS rank, *
          FROM co ORDER BY co_occurrence_count DESC, product_a, product_b LIMIT 5),
nm AS (SELECT product_id, CASE WHEN length(coalesce(name, 'Unknown')) > 25
                               THEN substring(coalesce(name, 'Unknown'), 1, 22) || '...'
                               ELSE coalesce(name, 'Unknown') END AS nm FROM shop_products)
SELECT CAST(rank AS INTEGER) AS rank, product_a, product_b, co_occurrence_count,
       coalesce(a.nm, product_a) AS name_a, coalesce(b.nm, product_b) AS name_b,
       coalesce(a.nm, product_a) || chr(10) || '+' || chr(10) || coalesce(b.nm, product_b) AS pair_label
FROM top LEFT JOIN nm a ON top.product_a = a.product_id LEFT JOIN nm b ON top.product_b = b.product_id
"""

_FUNNEL = """
WITH s AS (SELECT session_id, bool_or(coalesce(cardinality(cart_contents), 0) > 0) AS has_cart
           FROM web_sessions GROUP BY session_id),
st AS (SELECT count(*) AS total_sessions, count(*) FILTER (WHERE has_cart) AS cart_sessions FROM s)
"""


def _funnel_select(purchases_sql: str) -> str:
    return _FUNNEL + f"""
, p AS ({purchases_sql})
SELECT total_sessions, cart_sessions, purchases,
       CAST((CAST(cart_sessions AS HUGEINT) * 20000 + total_sessions) // (2 * total_sessions) AS DOUBLE) / 100 AS view_to_cart_rate,
       CASE WHEN cart_sessions > 0 THEN CAST((CAST(purchases AS HUGEINT) * 20000 + cart_sessions) // (2 * cart_sessions) AS DOUBLE) / 100
            ELSE 0.0 END AS cart_to_purchase_rate,
       CAST((CAST(purchases AS HUGEINT) * 20000 + total_sessions) // (2 * total_sessions) AS DOUBLE) / 100 AS overall_conversion
FROM st, p WHERE total_sessions > 0
"""


INTEGRATED_FUNNEL_SQL = _funnel_select(
    "SELECT count(DISTINCT transaction_id) AS purchases FROM shop_transactions WHERE status = 'completed'")

ATTRIBUTED_FUNNEL_SQL = _funnel_select(
    "SELECT count(DISTINCT transaction_id) AS purchases FROM shop_transactions t "
    "WHERE status = 'completed' AND session_id IN (SELECT session_id FROM s WHERE has_cart)")
