"""Streaming jobs over the app tracker feed (``page_events``).

All jobs read the feed as a file stream in arrival order and keep their
progress in a Structured Streaming checkpoint under the run folder; outputs
go through ``VersionedBatchSink`` so a stop and restart neither loses nor
repeats anything.

* ``dedupe_events``: stateful ``dropDuplicates(event_id)``, appended once.
* ``late_events``: side output of events that arrived long after they
  happened or carry a clock ahead of arrival.
* ``product_daily_metrics``: running per (product, day) counts in update
  mode; a late event updates its own day.
* ``visit_funnel``: running per (day, visit) flags in update mode; the daily
  funnel counts them when read.
* ``sessionize``: event-time sessions (gap over 30 minutes) per visit key.
  Spark's session windows only emit after the watermark passes, which would
  drop late events, so the stream keeps running sums per (visit, half hour) in
  update mode, and the sessions are put together from those when read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import norm_page_type, utc_date
from shoplens.operators import tracker as E
from shoplens.sources.schemas import PAGE_EVENTS_DDL
from shoplens.streaming.sinks import VersionedBatchSink

EVENT_COLUMNS = ("event_id", "session_key", "user_id", "event_time", "received_at", "event_type", "page_type",
                 "product_id")
METRICS_SCHEMA = "product_id string, date date, views bigint, cart_adds bigint, units_added bigint"
VISIT_SCHEMA = "date date, session_key string, cart boolean, checkout boolean, confirmation boolean"
SLOT_SCHEMA = ("session_key string, slot bigint, user_id string, start_time timestamp, end_time timestamp, "
               "event_count bigint, page_views bigint, cart_adds bigint")
LATE_SCHEMA = "event_id bigint, event_time timestamp, received_at timestamp, lateness_seconds bigint, kind string"


@dataclass
class FeedSource:
    """Where the feed's files land: a folder and a file-name glob."""
    folder: str
    glob: str = "*.parquet"
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        r = spark.readStream.schema(PAGE_EVENTS_DDL).option("pathGlobFilter", self.glob)
        if self.files_per_batch:
            r = r.option("maxFilesPerTrigger", str(self.files_per_batch))
        return r.parquet(self.folder)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def dedupe_events(spark: SparkSession, source: FeedSource, work: str) -> DataFrame:
    """Each event once across the whole stream and across restarts."""
    sink = VersionedBatchSink(f"{work}/events")
    stream = source.stream(spark).select(*EVENT_COLUMNS).dropDuplicates(["event_id"])
    _run(stream.writeStream.foreachBatch(lambda df, n: sink.write(df, n)), f"{work}/_checkpoint_dedupe")
    schema = ", ".join(f"{c} {t}" for c, t in _event_types().items())
    return sink.read(spark, schema).drop("_batch")


def _event_types() -> dict[str, str]:
    types = dict(part.strip().split(" ", 1) for part in PAGE_EVENTS_DDL.split(", "))
    return {c: types[c] for c in EVENT_COLUMNS}


def late_events(spark: SparkSession, source: FeedSource, work: str, max_delay_seconds: int = 3600) -> DataFrame:
    """Quarantine of late and clock-ahead events, each event once."""
    sink = VersionedBatchSink(f"{work}/late")
    stream = source.stream(spark).select("event_id", "event_time", "received_at").dropDuplicates(["event_id"])
    flagged = E.late_events(stream, max_delay_seconds)
    _run(flagged.writeStream.foreachBatch(lambda df, n: sink.write(df, n)), f"{work}/_checkpoint_late")
    return sink.read(spark, LATE_SCHEMA).drop("_batch")


def product_daily_metrics(spark: SparkSession, source: FeedSource, work: str) -> DataFrame:
    """Running views, cart adds and units added per product and event day."""
    sink = VersionedBatchSink(f"{work}/metrics")
    events = source.stream(spark).select("event_id", "event_time", "event_type", "product_id", "quantity")
    running = E.product_event_metrics(events.dropDuplicates(["event_id"]))
    _run(running.writeStream.outputMode("update").foreachBatch(lambda df, n: sink.write(df, n)),
         f"{work}/_checkpoint_metrics")
    return sink.read_latest(spark, METRICS_SCHEMA, ["product_id", "date"])


def visit_funnel(spark: SparkSession, source: FeedSource, work: str) -> DataFrame:
    """Daily funnel of visits: active, with a cart add, at checkout, at confirmation."""
    sink = VersionedBatchSink(f"{work}/visits")
    ev = source.stream(spark).select("event_id", "session_key", "event_time", "event_type", "page_type")
    ev = ev.dropDuplicates(["event_id"]).filter(F.col("session_key").isNotNull())
    pt = norm_page_type("page_type")
    view = F.col("event_type") == E.PAGE_VIEW
    flags = ev.groupBy(utc_date("event_time").alias("date"), "session_key").agg(
        F.max(F.col("event_type") == E.ADD_TO_CART).alias("cart"),
        F.max(view & (pt == "checkout")).alias("checkout"),
        F.max(view & (pt == "confirmation")).alias("confirmation"),
    )
    _run(flags.writeStream.outputMode("update").foreachBatch(lambda df, n: sink.write(df, n)),
         f"{work}/_checkpoint_visits")
    visits = sink.read_latest(spark, VISIT_SCHEMA, ["date", "session_key"])
    return visits.groupBy("date").agg(
        F.count("*").alias("active_visits"),
        F.count_if("cart").alias("cart_visits"),
        F.count_if("checkout").alias("checkout_visits"),
        F.count_if("confirmation").alias("confirmation_visits"),
    )


def sessionize(spark: SparkSession, source: FeedSource, work: str,
               gap_seconds: int = E.SESSION_GAP_SECONDS) -> DataFrame:
    """Event-time sessions per visit key over the whole stream, late events included."""
    sink = VersionedBatchSink(f"{work}/session_slots")
    events = source.stream(spark).select("event_id", "session_key", "user_id", "event_time", "event_type")
    running = E.event_slots(events.dropDuplicates(["event_id"]), gap_seconds)
    _run(running.writeStream.outputMode("update").foreachBatch(lambda df, n: sink.write(df, n)),
         f"{work}/_checkpoint_sessions")
    return E.sessions_of_slots(sink.read_latest(spark, SLOT_SCHEMA, ["session_key", "slot"]), gap_seconds)
