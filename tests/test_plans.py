"""Physical-plan checks: filters reach the scan, columns are pruned, hot paths
stay in the JVM, and one-row results are not cross joins."""

from __future__ import annotations

import os

import pytest

from shoplens.operators import clickstream as K
from shoplens.operators import cleaning
from shoplens.plans import affinity, clickstream, core, customers, revenue, sales
from shoplens.sources import tables as T
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_user_lookup_filter_is_pushed(spark, root):
    p = plan(core.lookup_user_transactions(spark, root))
    assert "EqualTo(user_id,user_000000007)" in p.split("PushedFilters:")[1].split("\n")[0]
    p = plan(K.user_sessions(T.sessions(spark, root), "user_000000007", 5))
    assert "EqualTo(user_id,user_000000007)" in p
    p = plan(cleaning.lookup_transaction(T.transactions(spark, root), "txn_x"))
    assert "EqualTo(transaction_id,txn_x)" in p


def test_status_filter_is_pushed(spark, root):
    assert "EqualTo(status,completed)" in plan(customers.user_lifetime_summary(spark, root))


def test_nested_columns_are_pruned(spark, root):
    p = plan(core.session_device_profile(spark, root))
    assert "ReadSchema: struct<session_id:string,device_profile:struct<type:string,os:string,browser:string>>" in p
    p = plan(affinity.product_cooccurrence(spark, root))
    assert "ReadSchema: struct<session_id:string,viewed_products:array<string>>" in p


@pytest.mark.parametrize("fn", [
    affinity.product_cooccurrence, affinity.affinity_lift, clickstream.product_daily_metrics,
    clickstream.purchase_journey, clickstream.page_dwell_times, customers.segmentation_tags,
    sales.category_revenue_trend, revenue.state_revenue, core.transaction_documents,
])
def test_no_python_and_no_cross_products(spark, root, fn):
    p = plan(fn(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, bad


def test_identical_copies_deduplicate_by_hash(spark, root):
    p = plan(core.clean_sessions(spark, root))
    assert "SortAggregate" not in p and "HashAggregate" in p


def test_sql_views(spark, root):
    names = T.register_views(spark, root, prefix="t_")
    assert "t_sessions" in names
    n = spark.sql("SELECT count(*) FROM t_sessions WHERE referrer IS NULL").first()[0]
    assert n == 0
    assert spark.sql("SELECT count(DISTINCT session_id) = count(*) FROM t_sessions").first()[0]


def test_dates_and_texts_are_utc_in_any_session_zone(spark, root):
    from shoplens.plans import clickstream as C

    utc = sorted(tuple(r) for r in C.product_daily_metrics(spark, root).select("product_id", "date").collect())
    cells_utc = sorted(tuple(r) for r in C.sessions_to_cells(spark, root).filter(
        "qualifier = 'start_time'").select("session_id", "value").collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        west = sorted(tuple(r) for r in C.product_daily_metrics(spark, root).select("product_id", "date").collect())
        cells_west = sorted(tuple(r) for r in C.sessions_to_cells(spark, root).filter(
            "qualifier = 'start_time'").select("session_id", "value").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == west and cells_utc == cells_west
