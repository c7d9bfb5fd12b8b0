"""Streaming jobs end where the batch rules end, whatever the batching and
however often they are stopped and restarted."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import tracker as E
from shoplens.plans import jobs
from shoplens.session import new_run_dir
from shoplens.sources import tables as T
from shoplens.streaming import ingest
from shoplens.streaming import tracker as ST
from tests.conftest import data_root, norm


def rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark):
    """The tracker feed cut into files that land in arrival order, first half then the rest."""
    root = os.path.join(data_root(), request.param)
    events = T.page_events(spark, root)
    numbered = events.withColumn("_n", F.floor(F.monotonically_increasing_id() / F.lit(997)))
    parts = sorted(r[0] for r in numbered.select("_n").distinct().collect())
    return events, numbered, parts


def _run_twice(spark, feed, job):
    """Land half the files, run, land the rest, restart, run once more with nothing new."""
    events, numbered, parts = feed
    landing = new_run_dir(spark, "landing")
    half, rest = parts[: len(parts) // 2], parts[len(parts) // 2:]

    def land(ids):
        for i in ids:
            numbered.filter(F.col("_n") == i).drop("_n").coalesce(1).write.parquet(f"{landing}/drop_{i:05d}")

    work = new_run_dir(spark, "stream")
    src = ST.FeedSource(f"{landing}/drop_*", "*.parquet", files_per_batch=2)
    land(half)
    job(spark, src, work)
    land(rest)
    job(spark, src, work)
    return job(spark, src, work), events


def test_dedupe(spark, feed):
    got, events = _run_twice(spark, feed, ST.dedupe_events)
    want = E.distinct_events(events).select(*ST.EVENT_COLUMNS)
    assert rows(got) == rows(want)


def test_late_events(spark, feed):
    got, events = _run_twice(spark, feed, ST.late_events)
    assert rows(got) == rows(E.late_events(E.distinct_events(events)))


def test_product_metrics(spark, feed):
    got, events = _run_twice(spark, feed, ST.product_daily_metrics)
    assert rows(got) == rows(E.product_event_metrics(E.distinct_events(events)))


def test_funnel_counts(spark, feed):
    got, events = _run_twice(spark, feed, ST.visit_funnel)
    assert rows(got) == rows(E.visit_funnel_counts(E.distinct_events(events)))


def test_sessionize(spark, feed):
    got, events = _run_twice(spark, feed, ST.sessionize)
    assert rows(got) == rows(E.sessionize_events(events))


def test_session_gap_boundary(spark):
    ddl = "event_id bigint, session_key string, user_id string, event_time timestamp, event_type string"
    df = spark.createDataFrame(
        [(1, "k", None, "2026-07-01 10:00:00", "page_view"), (2, "k", "u", "2026-07-01 10:30:00", "page_view"),
         (3, "k", None, "2026-07-01 11:00:00.000001", "add_to_cart")], ddl.replace("timestamp", "string"))
    df = df.withColumn("event_time", F.to_timestamp("event_time"))
    got = [(r["session_no"], r["event_count"], r["user_id"]) for r in
           E.sessionize_events(df).orderBy("session_no").collect()]
    assert got == [(1, 2, "u"), (2, 1, None)]


def test_session_file_ingest_survives_restarts(spark):
    root = os.path.join(data_root(), "odd")
    sessions = jobs.read_declared(spark, root, T.SESSIONS)
    run = new_run_dir(spark, "ingest")
    numbered = sessions.withColumn("_f", F.pmod(F.monotonically_increasing_id(), F.lit(5)))
    for i in range(5):
        numbered.filter(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(f"{run}/landing/drop_{i}")
        if i in (1, 3):
            ingest.ingest_session_files(spark, f"{run}/landing/drop_*", f"{run}/t", f"{run}/c")
    got = ingest.ingest_session_files(spark, f"{run}/landing/drop_*", f"{run}/t", f"{run}/c")
    want = sessions.dropDuplicates(["session_id"])
    assert rows(got) == rows(want)


def test_sessions_from_slots_equal_single_window(spark):
    """Sessions put together from half-hour sums equal one ordered pass over all events."""
    from pyspark.sql import Window

    root = os.path.join(data_root(), "sf0.01")
    ev = E.distinct_events(T.page_events(spark, root)).filter(F.col("session_key").isNotNull())
    w = Window.partitionBy("session_key").orderBy("event_time", "event_id")
    gap = F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(w))
    flags = ev.withColumn("_new", F.when(gap.isNull() | (gap > 1800 * 1000000), 1).otherwise(0))
    numbered = flags.withColumn("session_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    want = numbered.groupBy("session_key", F.col("session_no").cast("int").alias("session_no")).agg(
        F.min("event_time").alias("start_time"), F.count("*").alias("event_count"))
    got = E.sessionize_events(T.page_events(spark, root)).select("session_key", "session_no", "start_time",
                                                                   "event_count")
    assert rows(got) == rows(want)
