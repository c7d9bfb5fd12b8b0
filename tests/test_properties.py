"""Laws and brute-force checks for operators whose answer has no SQL statement
of its own: pair-count laws, exact quantiles, the stock fold, cell
round trips, upsert idempotence and the approximate queries' error bounds."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions.quantiles import rank_quantiles
from shoplens.operators import affinity as A
from shoplens.operators import cells, inventory
from shoplens.plans import affinity, clickstream, customers, revenue, tracker
from shoplens.sources import tables as T
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def test_pair_counts_sum_to_k_choose_two(spark, root):
    sp = A.session_products(T.sessions(spark, root))
    expected = sp.select(F.sum(F.size("products") * (F.size("products") - 1) / 2)).first()[0] or 0
    total = affinity.product_cooccurrence(spark, root).agg(F.sum("co_occurrence_count")).first()[0] or 0
    assert total == expected
    assert affinity.coview_pairs(spark, root).count() == expected


def test_pairs_equal_self_join(spark, root):
    mv = affinity.multi_product_views(spark, root)
    a, b = mv.alias("a"), mv.alias("b")
    joined = a.join(b, (F.col("a.session_id") == F.col("b.session_id")) & (F.col("a.product_id") < F.col("b.product_id")))
    brute = joined.select(F.col("a.session_id"), F.col("a.product_id"), F.col("b.product_id"))
    pairs = affinity.coview_pairs(spark, root)
    assert pairs.exceptAll(brute).count() == 0 and brute.exceptAll(pairs).count() == 0


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-50, max_value=10_000), min_size=1, max_size=60))
def test_rank_quantiles_match_rank_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x long")
    row = rank_quantiles(df, "x", [0.8, 0.4, 0.0, 0.999], "q").first()
    s = sorted(values)
    n = len(s)
    for i, q in enumerate([0.8, 0.4, 0.0, 0.999]):
        assert row[f"q{i}"] == s[min(math.floor(n * q), n - 1)]


def test_rank_quantiles_on_decimals_with_repeats(spark):
    vals = [f"{v / 7:.2f}" for v in range(1, 400)] * 3 + ["0.00"] * 50
    df = spark.createDataFrame([(v,) for v in vals], "x string").select(F.col("x").cast("decimal(18,2)").alias("x"))
    row = rank_quantiles(df, "x", [0.8, 0.4], "q").first()
    s = sorted(float(v) for v in vals)
    n = len(s)
    assert float(row["q0"]) == s[math.floor(n * 0.8)] and float(row["q1"]) == s[math.floor(n * 0.4)]


@pytest.mark.parametrize("chunk_bits", [2, 17])
def test_request_ledger_with_deliveries_and_one_hot_product(spark, chunk_bits):
    """Any cut into chunks gives the plain fold's answer, for one product with most requests too."""
    random = np.random.default_rng(5)
    stock = {"hot": 5, "plain": 40, "none": None}
    requests = [(i, str(random.choice(["hot", "hot", "hot", "plain", "none", "unknown"])), int(random.integers(0, 40)),
                 None if i % 50 == 0 else int(random.choice([-30, -2, 1, 1, 1, 2, 3, 25]))) for i in range(900)]
    feed = spark.createDataFrame(requests + requests[:20], "request_id long, product_id string, t int, quantity int")
    products = spark.createDataFrame(list(stock.items()), "product_id string, current_stock int")
    got = inventory.request_ledger(
        feed.withColumn("requested_at", F.timestamp_seconds("t")), products, chunk_bits).collect()
    left, want = {p: s or 0 for p, s in stock.items()}, []
    for i, product, _, quantity in sorted(requests, key=lambda r: (r[2], r[0])):
        if product in left:
            accepted = quantity is not None and quantity <= left[product]
            left[product] -= quantity if accepted else 0
            want.append((i, product, quantity, accepted, left[product]))
    assert sorted(map(tuple, got)) == sorted(want)


def test_one_huge_quantity_on_a_hot_product(spark):
    """Made-up requests: the size of the step functions follows the requests, not the largest quantity."""
    r = random.Random(9)
    requests = [(i, "hot", i // 3, r.choice([1, 2, 3, 40, -90, None])) for i in range(30_000)]
    requests[12_345] = (12_345, "hot", 4115, 2_000_000_000)
    products = spark.createDataFrame([("hot", 700)], "product_id string, current_stock int")
    feed = spark.createDataFrame(requests, "request_id long, product_id string, t long, quantity int")
    got = inventory.request_ledger(feed.withColumn("requested_at", F.timestamp_seconds("t")), products, 12).collect()
    stock, want = 700, []
    for i, product, _, quantity in requests:
        accepted = quantity is not None and quantity <= stock
        stock -= quantity if accepted else 0
        want.append((i, product, quantity, accepted, stock))
    assert sorted(map(tuple, got)) == want


@pytest.mark.parametrize("few", [(256, 4096), (3, 5)])
def test_steps_give_the_end_of_every_start(monkeypatch, few):
    monkeypatch.setattr(inventory, "FEW_REQUESTS", few[0])
    monkeypatch.setattr(inventory, "FEW_STOCKS", few[1])
    r = random.Random(2)
    for _ in range(40):
        quantities = np.array([r.choice([1, 2, 5, 30, -20]) for _ in range(60)])
        low = r.randrange(50)
        starts, lost = inventory.steps(quantities, low, low + 200)
        for start in range(low, low + 201):
            stock = start
            for quantity in quantities.tolist():
                stock -= quantity if quantity <= stock else 0
            assert start - lost[np.searchsorted(starts, start, "right") - 1] == stock


def test_stock_ledger_against_python_fold(spark, root):
    req = inventory.order_requests(T.transactions(spark, root), T.products(spark, root)).collect()
    by_product = {}
    for r in sorted(req, key=lambda r: (r["product_id"], r["timestamp"], r["transaction_id"], r["line_no"])):
        by_product.setdefault(r["product_id"], []).append(r)
    want = {}
    for rows in by_product.values():
        stock = rows[0]["opening_stock"]
        for r in rows:
            ok = r["quantity"] is not None and r["quantity"] <= stock
            stock -= r["quantity"] if ok else 0
            want[(r["transaction_id"], r["line_no"])] = (ok, stock)
    got = {(r["transaction_id"], r["line_no"]): (r["accepted"], r["stock_after"])
           for r in inventory.stock_ledger(T.transactions(spark, root), T.products(spark, root)).collect()}
    assert got == want


def test_cells_round_trip(spark, root):
    sessions = T.sessions(spark, root)
    back = cells.cells_to_sessions(cells.sessions_to_cells(sessions))
    one = (cells.sessions_to_cells(sessions).select("session_id", "row_key").distinct()
           .groupBy("row_key").agg(F.count("*").alias("n"), F.first("session_id").alias("session_id"))
           .filter("n = 1"))
    src = sessions.dropDuplicates(["session_id"]).join(one, "session_id")
    want = src.select("row_key", F.transform(
        "page_views", lambda v: F.struct(F.timestamp_millis(F.unix_millis(v["timestamp"])).alias("t"),
                                         v["page_type"], v["product_id"], v["category_id"], v["view_duration"]))
        .alias("pv"), "cart_contents")
    got = back.join(one, "row_key").select("row_key", F.transform(
        "page_views", lambda v: F.struct(v["view_time"].alias("t"), v["page_type"], v["product_id"],
                                         v["category_id"], v["duration"])).alias("pv"), "cart")
    cmp = want.join(got, "row_key")
    bad = cmp.filter((F.array_sort(want["pv"]) != F.array_sort(got["pv"]))
                     | (F.coalesce(F.size(F.map_keys("cart_contents")), F.lit(0)) != F.size(F.map_keys("cart"))))
    assert bad.count() == 0
    assert cmp.count() == one.count()


def test_malformed_cells_get_defaults(spark):
    rows = [("k", "activity", "pv_12", "{}"), ("k", "activity", "pv_x_home_y", "nope"),
            ("k", "activity", "pv_9223370332751575807__002", '{"duration": 4}'),
            ("k", "activity", "pv_9223370332751575807_product_detail_001", '{"duration": 5, "product_id": "p"}'),
            ("k", "activity", "cart_p", "[["), ("k", "session", "session_id", "s")]
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string")
    out = cells.cells_to_sessions(df).first()
    views = [(v["page_type"], v["seq"], v["duration"], v["product_id"], v["view_time"] is None) for v in out["page_views"]]
    assert views[0] == ("product_detail", 1, 5, "p", False)
    assert views[1] == ("unknown", 2, 4, None, False)
    assert sorted(views[2:]) == [("home", 0, None, None, True), ("unknown", 0, None, None, True)]
    assert out["cart"]["p"]["quantity"] is None


def test_upsert_is_idempotent_and_latest_wins(spark, root):
    c = clickstream.sessions_to_cells(spark, root)
    once = cells.upsert_cells(c)
    twice = cells.upsert_cells(c.unionByName(c))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == c.select("row_key", "family", "qualifier").distinct().count()


def test_approx_thresholds_within_bound(spark, root):
    summary = customers.user_lifetime_summary(spark, root)
    approx = customers.approx_segmentation_thresholds(spark, root).first()
    n = summary.count()
    for col, fld in (("total_spent", "spend"), ("transaction_count", "count")):
        vals = sorted(r[0] for r in summary.select(col).collect())
        for q, suffix in ((0.8, "p80"), (0.4, "p40")):
            target = math.floor(n * q)
            allowed = {vals[i] for i in range(n) if abs(i - target) <= 0.01 * n}
            assert approx[f"{fld}_{suffix}"] in allowed


def test_approx_state_buyers_within_five_percent(spark, root):
    approx = {r["state"]: r["approx_users"] for r in revenue.approx_state_buyers(spark, root).collect()}
    exact = {r["state"]: r["total_users"] for r in revenue.state_revenue(spark, root, floor=None).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_approx_daily_visitors_within_five_percent(spark, root):
    got = clickstream.approx_daily_visitors(spark, root).collect()
    s = T.sessions(spark, root).filter("user_id is not null").dropDuplicates(["session_id"])
    exact = {r[0]: (r[1], r[2]) for r in s.groupBy(F.to_date("start_time")).agg(
        F.count_distinct("user_id"), F.count("*")).collect()}
    assert {r["date"] for r in got} == set(exact)
    for r in got:
        users, sessions = exact[r["date"]]
        assert abs(r["approx_visitors"] - users) <= 0.05 * users and r["sessions"] == sessions


def test_top_viewed_products_are_the_top(spark, root):
    ev = T.page_events(spark, root).dropDuplicates(["event_id"]).filter(
        "event_type = 'page_view' and product_id is not null")
    exact = {r[0]: r[1] for r in ev.groupBy("product_id").count().collect()}
    total = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)] if exact else 0
    got = tracker.approx_top_viewed_products(spark, root).collect()
    assert len(got) == min(20, len(exact))
    for r in got:
        assert exact[r["product_id"]] >= c20 - 0.001 * total
        assert abs(r["approx_views"] - exact[r["product_id"]]) <= 0.001 * total


def test_pivot_cells_are_daily_name_sums(spark, root):
    from shoplens.plans import sales

    daily = sales.daily_sales_by_category(spark, root).filter("category_name is not null")
    want = {(r[0], r[1]): r[2] for r in daily.groupBy("date", "category_name").agg(F.sum("revenue")).collect()}
    pivot = sales.category_revenue_pivot(spark, root)
    got = {}
    for r in pivot.collect():
        for name in pivot.columns[1:]:
            if r[name] is not None:
                got[(r["date"], name)] = r[name]
    assert got == want


def test_top_n_paths_agree(spark, root):
    from shoplens.functions.frames import top_n_per_key

    s = T.sessions(spark, root).filter("user_id is not null").dropDuplicates(["session_id"]).select(
        "user_id", "session_id", "start_time")
    order = [F.desc("start_time"), F.asc("session_id")]
    plain = top_n_per_key(s, "user_id", order, 3)
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "1")
    try:
        salted = top_n_per_key(s, "user_id", order, 3, salt_col="session_id")
        salted_rows = sorted(tuple(r) for r in salted.collect())
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    assert sorted(tuple(r) for r in plain.collect()) == salted_rows
