"""Restartable batch loading of sessions into a target table.

The target folder holds one committed attempt per loaded batch,
``target/batch=<n>/attempt=<id>/`` with Spark's ``_SUCCESS`` marker; the
markers are the progress record.  A load walks the batches in order, skips
those already committed, and writes each remaining batch's sessions minus
every session_id already committed (and minus repeats inside the batch).  A
stop during a batch leaves an attempt without a marker, which readers ignore
and the rerun supersedes with a fresh attempt, so whatever the stop point the
final table holds each session exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.frames import distinct_by
from shoplens.sources import storage


def _batch_dir(target: str, n: int) -> str:
    return f"{target.rstrip('/')}/batch={n:06d}"


def committed_attempt(spark: SparkSession, target: str, n: int) -> str | None:
    """The committed attempt folder of batch ``n`` (first by name), if any."""
    bdir = _batch_dir(target, n)
    for d in storage.list_dirs(spark, bdir):
        if d.startswith("attempt=") and storage.is_committed(spark, f"{bdir}/{d}"):
            return f"{bdir}/{d}"
    return None


def committed_paths(spark: SparkSession, target: str) -> list[str]:
    t = target.rstrip("/")
    out = []
    for d in storage.list_dirs(spark, t):
        if d.startswith("batch="):
            a = committed_attempt(spark, t, int(d.split("=", 1)[1]))
            if a:
                out.append(a)
    return out


def read_loaded(spark: SparkSession, target: str, schema) -> DataFrame:
    """The sessions loaded so far (committed batches only)."""
    paths = committed_paths(spark, target)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def load_session_batches(spark: SparkSession, batches: Sequence[DataFrame], target: str,
                         stop_after: int | None = None, key: str = "session_id") -> DataFrame:
    """Load ``batches`` in order into ``target``; return the loaded table.

    ``stop_after`` ends the run after that many batches have been handled in
    this call (used to exercise restarts); a later call resumes.
    """
    handled = 0
    for n, batch in enumerate(batches):
        if committed_attempt(spark, target, n):
            continue
        if stop_after is not None and handled >= stop_after:
            break
        rows = distinct_by(batch, key)
        done = committed_paths(spark, target)
        if done:
            seen = spark.read.parquet(*done).select(key)
            rows = rows.join(seen, key, "left_anti")
        rows.write.mode("errorifexists").parquet(f"{_batch_dir(target, n)}/attempt={uuid.uuid4().hex}")
        handled += 1
    schema = batches[0].schema if batches else None
    return read_loaded(spark, target, schema)
