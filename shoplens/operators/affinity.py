"""Co-view affinity: pairs of products viewed in the same session, their
counts, a random-pairing baseline, lift/PMI and a Poisson check.

Pairs are generated inside each session row from its sorted, distinct product
list (one product after the other), which is equivalent to the
self-join on (session, p1 < p2) but needs neither the join nor its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.frames import one_row, ranked_top
from shoplens.operators.cleaning import distinct_sessions

TOP_PAIRS = 5


def session_products(sessions: DataFrame) -> DataFrame:
    """Sessions with at least two distinct non-null viewed products, sorted."""
    s = distinct_sessions(sessions.select("session_id", "viewed_products"))
    prods = F.array_sort(F.array_distinct(F.filter("viewed_products", lambda x: x.isNotNull())))
    return s.select("session_id", prods.alias("products")).filter(F.size("products") >= 2)


def multi_product_views(sessions: DataFrame) -> DataFrame:
    """One row per (session, product) of multi-product sessions."""
    return session_products(sessions).select("session_id", F.explode("products").alias("product_id"))


def _pairs(products: DataFrame, *keep: str) -> DataFrame:
    """Rows (*keep, product_a, product_b); no row ever holds all pairs of a session."""
    first = products.select(*keep, "products", F.posexplode("products").alias("_at", "product_a"))
    others = F.slice("products", F.col("_at") + 2, F.size("products"))
    return first.select(*keep, "product_a", F.explode(others).alias("product_b"))


def coview_pairs(sessions: DataFrame) -> DataFrame:
    """Every unordered pair (product_a < product_b) viewed in the same session."""
    return _pairs(session_products(sessions), "session_id")


def product_cooccurrence(sessions: DataFrame) -> DataFrame:
    """Sessions per unordered product pair (map-side partial counts, then one shuffle)."""
    return cooccurrence_of(session_products(sessions))


def cooccurrence_of(products: DataFrame) -> DataFrame:
    """Pair counts from a ``session_products`` frame."""
    return _pairs(products).groupBy("product_a", "product_b").agg(F.count("*").alias("co_occurrence_count"))


def top_product_pairs(cooccurrence: DataFrame, k: int = TOP_PAIRS) -> DataFrame:
    """The ``k`` most co-viewed pairs, ties by product_a then product_b."""
    return ranked_top(
        cooccurrence, [F.desc("co_occurrence_count"), F.asc("product_a"), F.asc("product_b")], k
    ).select("rank", "product_a", "product_b", "co_occurrence_count")


def affinity_baseline(sessions: DataFrame, cooccurrence: DataFrame | None = None) -> DataFrame:
    """One row: N products, pair instances, N(N-1)/2, expected count per pair, observed max.

    Pair instances are summed as k(k-1)/2 per session, without generating pairs.
    """
    return baseline_of(session_products(sessions), cooccurrence)


def baseline_of(sp: DataFrame, cooccurrence: DataFrame | None = None) -> DataFrame:
    """The baseline row from a ``session_products`` frame (and its pair counts)."""
    if cooccurrence is None:
        cooccurrence = cooccurrence_of(sp)
    n_products = sp.select(F.explode("products").alias("p")).distinct().agg(
        F.count("*").alias("distinct_products"))
    instances = sp.select(F.size("products").cast("long").alias("k")).agg(
        F.coalesce(F.sum(F.col("k") * (F.col("k") - 1) / 2), F.lit(0)).cast("long").alias("total_pair_instances"))
    top = cooccurrence.agg(F.coalesce(F.max("co_occurrence_count"), F.lit(0)).cast("long").alias("observed_max_count"))
    row = one_row(n_products, instances, top)
    possible = (F.col("distinct_products") * (F.col("distinct_products") - 1) / 2).cast("long")
    return row.select(
        "distinct_products", "total_pair_instances", possible.alias("possible_pairs"),
        F.when(possible > 0, F.col("total_pair_instances") / possible).otherwise(F.lit(0.0)).alias(
            "expected_count_per_pair"),
        "observed_max_count",
    )


def affinity_lift(sessions: DataFrame, cooccurrence: DataFrame | None = None) -> DataFrame:
    """Lift n_ab*S/(n_a*n_b) and PMI log2(lift) of every co-viewed pair.

    The per-product session counts are one row per product; AQE broadcasts
    them when they are small at run time, else both joins are sort-merge.
    """
    return lift_of(session_products(sessions), cooccurrence)


def lift_of(sp: DataFrame, cooccurrence: DataFrame | None = None) -> DataFrame:
    """The same from a ``session_products`` frame (and its pair counts)."""
    if cooccurrence is None:
        cooccurrence = cooccurrence_of(sp)
    s_total = sp.agg(F.count("*").alias("S"))
    per_product = sp.select(F.explode("products").alias("p")).groupBy("p").agg(F.count("*").alias("n"))
    a = per_product.select(F.col("p").alias("product_a"), F.col("n").alias("count_a"))
    b = per_product.select(F.col("p").alias("product_b"), F.col("n").alias("count_b"))
    j = cooccurrence.join(a, "product_a").join(b, "product_b")
    s_val = s_total.select("S").scalar()
    lift = F.col("co_occurrence_count") * s_val.cast("double") / (F.col("count_a") * F.col("count_b"))
    return j.select(
        "product_a", "product_b", "co_occurrence_count", "count_a", "count_b", lift.alias("lift"),
    ).withColumn("pmi", F.log2("lift"))


def _log_factorial(c):
    """ln(c!) exactly from a product for c <= 20, Stirling's series beyond (error < 1e-15)."""
    cd = c.cast("double")
    stirling = (
        (cd + 0.5) * F.log(cd) - cd + 0.5 * F.log(F.lit(2 * 3.141592653589793))
        + 1.0 / (12.0 * cd) - 1.0 / (360.0 * F.pow(cd, 3)) + 1.0 / (1260.0 * F.pow(cd, 5))
    )
    return F.when(c <= 20, F.log(F.factorial(c).cast("double"))).otherwise(stirling)


def affinity_poisson_check(baseline: DataFrame, cooccurrence: DataFrame) -> DataFrame:
    """Observed pairs per co-view count c = 0..max against P * Poisson(m).pmf(c)."""
    hist = cooccurrence.groupBy(F.col("co_occurrence_count").alias("count")).agg(F.count("*").alias("_obs"))
    pairs_seen = cooccurrence.agg(F.count("*").alias("_seen"))
    base = one_row(baseline.select("possible_pairs", "expected_count_per_pair", "observed_max_count"), pairs_seen)
    grid = base.filter(F.col("possible_pairs") > 0).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("observed_max_count"))).alias("count")
    )
    g = grid.join(hist, "count", "left")
    P = F.col("possible_pairs").cast("double")
    m = F.col("expected_count_per_pair")
    c = F.col("count")
    pmf_log = -m + c.cast("double") * F.log(m) - _log_factorial(c)
    expected = F.when(m > 0, P * F.exp(pmf_log)).otherwise(F.when(c == 0, P).otherwise(F.lit(0.0)))
    observed = F.when(c == 0, F.col("possible_pairs") - F.col("_seen")).otherwise(F.coalesce(F.col("_obs"), F.lit(0)))
    return g.select(c.cast("long").alias("count"), observed.cast("long").alias("observed_pairs"),
                    expected.alias("expected_pairs"))
