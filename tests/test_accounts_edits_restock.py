"""Linked accounts, text edits, restocking and the two-way table against plain versions, on made-up rows and on stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from shoplens.operators import accounts, edits, restock
from shoplens.plans import exports, reviews
from shoplens.session import new_run_dir, table_dir
from shoplens.sources import storage, two_way
from shoplens.sources import tables as T
from tests.conftest import assert_same_rows, data_root, duck, spark_rows


def test_long_chains_and_busy_addresses_make_one_group(spark):
    chain = [(f"c{i:02d}", f"10.0.0.{j}") for i in range(40) for j in (i, i + 1)]
    busy = [(f"b{i:03d}", "10.9.9.9") for i in range(300)]
    alone = [("x1", ""), ("x2", ""), ("x3", None), ("x4", None), (None, "10.0.0.1"), (None, "10.7.7.7"), ("x5", "10.7.7.7"), ("x5", "10.7.7.7")]
    rows = chain + busy + alone + chain
    random.Random(3).shuffle(rows)
    sessions = spark.createDataFrame(rows, "user_id string, ip string").select("user_id", F.struct(F.col("ip").alias("ip_address")).alias("geo_data"))
    orders = spark.createDataFrame(
        [("t1", "c05", 2.5), ("t1", "c05", 2.5), ("t2", "c39", 1.0), ("t3", "x5", 9.0), ("t4", None, 9.0)],
        "transaction_id string, user_id string, discount double").withColumn("discount", F.col("discount").cast("decimal(18,2)"))
    got = {r["user_id"]: tuple(r)[1:] for r in accounts.linked_accounts(sessions, orders).collect()}
    assert got == {u: ("c00", 40, 2, 3.5) for u, _ in chain} | {u: ("b000", 300, 0, 0) for u, _ in busy}


def test_linked_accounts_of_the_larger_tables(spark):
    root = os.path.join(data_root(), "sf0.1")
    got = spark_rows(reviews.linked_accounts(spark, root))
    assert got
    assert_same_rows(got, duck(root, reviews.LINKED_ACCOUNTS_SQL))


def test_edited_text_equals_a_plain_string(monkeypatch):
    monkeypatch.setattr(edits, "BLOCK", 8)
    r = random.Random(5)
    text, plain = edits.EditedText(), ""
    for _ in range(5000):
        position, removed = r.randrange(-2, len(plain) + 5), r.choice([0, 0, 1, 2, 30, -1])
        new = "".join(r.choice("ab é\n.,'9 😀") for _ in range(r.choice([0, 1, 3, 40])))
        start = min(max(position, 0), len(plain))
        plain = plain[:start] + new + plain[start + max(removed, 0):]
        text.edit(position, removed, new)
        assert (text.chars, text.tokens) == (len(plain), len(edits.TOKEN.findall(plain)))
    assert len(edits.TOKEN.findall("it's 12.5 cm")) == 7


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_edits_of_stored_texts_equal_a_replay(spark, folder):
    root = os.path.join(data_root(), folder)
    rows = {r["edit_id"]: r for r in T.read(spark, root, "text_edits").collect()}
    texts, expected = {}, {}
    for r in sorted(rows.values(), key=lambda r: (r["edited_at"], r["edit_id"])):
        text = texts.get(r["doc_id"], "")
        start = min(max(r["position"], 0), len(text))
        text = text[:start] + (r["inserted"] or "") + text[start + max(r["removed"] or 0, 0):]
        texts[r["doc_id"]] = text
        expected[r["edit_id"]] = (r["doc_id"], len(text), len(edits.TOKEN.findall(text)))
    got = reviews.document_edits(spark, root).collect()
    assert len(got) == len(expected) and {r[0]: tuple(r)[1:] for r in got} == expected


def test_two_way_lookups_read_few_files(spark, sf001):
    exports.two_way_session_lookup(spark, sf001)
    target = table_dir(spark, "sessions_two_way")
    for lookup in ("key", "day"):
        report = storage.read_current(spark, f"{target}/_lookups/{lookup}").first()
        assert 0 < report["files_read"] < report["files_stored"] / 4
    stored = storage.read_current(spark, target)
    assert stored.columns == T.sessions(spark, sf001).columns
    assert stored.count() == T.sessions(spark, sf001).select("session_id").distinct().count()
    assert two_way.rows_of_key(spark, target, "user_id", "nobody").isEmpty()
    assert two_way.rows_of_day(spark, target, "start_time", dt.date(1999, 1, 1)).isEmpty()


def test_two_way_table_with_nulls(spark):
    target = new_run_dir(spark, "two_way")
    day = dt.datetime(2026, 8, 15, 12, tzinfo=dt.timezone.utc)
    rows = [("s1", None, day), ("s2", "u", None), ("s3", "u", day), ("s3", "u", day), ("s4", "U", day + dt.timedelta(days=1)), ("s5", None, None)]
    two_way.write_two_way(spark.createDataFrame(rows, "id string, user string, at timestamp"), target, "id", "user", "at")
    assert sorted(r["id"] for r in two_way.rows_of_key(spark, target, "user", "u").collect()) == ["s2", "s3"]
    assert sorted(r["id"] for r in two_way.rows_of_day(spark, target, "at", day.date()).collect()) == ["s1", "s3"]
    assert storage.read_current(spark, target).count() == 5


def test_restock_beats_repeating_the_last_weeks_and_never_looks_ahead(spark):
    root = os.path.join(data_root(), "sf0.1")
    products, orders = T.products(spark, root), T.transactions(spark, root)
    cutoff = dt.datetime(2026, 9, 15, tzinfo=dt.timezone.utc)
    got = {r["product_id"]: r for r in reviews.restock_job(spark, root).collect()}
    earlier = restock.restock(products, orders.where(F.col("timestamp") < F.lit(cutoff)), cutoff)
    assert {r["product_id"]: r["order_units"] for r in earlier.collect()} == {p: r["order_units"] for p, r in got.items()}
    sold = {"before": {}, "after": {}}
    seen = orders.where("timestamp IS NOT NULL").select("transaction_id", "timestamp", "items").distinct()
    for r in seen.select("timestamp", F.inline("items")).select("timestamp", "product_id", "quantity").collect():
        days = (r["timestamp"].replace(tzinfo=dt.timezone.utc) - cutoff).total_seconds() / 86400
        if -14 <= days < 14:
            side = sold["before" if days < 0 else "after"]
            side[r["product_id"]] = side.get(r["product_id"], 0) + (r["quantity"] or 0)

    def error(estimate):
        return math.sqrt(sum((estimate(p) - sold["after"].get(p, 0)) ** 2 for p in got) / len(got))

    assert error(lambda p: got[p]["expected_units"]) <= 0.85 * error(lambda p: sold["before"].get(p, 0))
    for p in products.collect():
        row = got[p["product_id"]]
        lacking = max(0, math.ceil(row["expected_units"] - p["current_stock"])) if p["is_active"] else 0
        assert row["expected_units"] >= 0 and row["order_units"] == lacking
    assert len(got) == products.count()
