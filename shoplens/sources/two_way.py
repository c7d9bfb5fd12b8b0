"""One stored table for lookups by an id and by time.

Rows follow a space-filling order over both: the bits of the ranks of the id's hash
and of the time alternate, so each file covers a small range of either.  A small table
beside the stored one has these ranges, and a lookup opens only files that can hold
what it asks for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources import storage

BITS = 8
FILES_AT_LEAST = 128


def _hash(key: str | Column) -> Column:
    return F.xxhash64(key)


def _rank(value: Column, steps: list[float]) -> Column:
    """How many of the steps, between which equal shares of all rows lie, are below a value; 0 for null."""
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, steps)), lambda step: step < value)), F.lit(0)) if steps else F.lit(0)


def _curve(*ranks: Column) -> Column:
    """The ranks' bits in turn, as one number."""
    place = F.lit(0)
    for bit in range(BITS):
        for i, rank in enumerate(ranks):
            place = place + F.shiftright(rank, bit).bitwiseAND(F.lit(1)) * (1 << len(ranks) * bit + i)
    return place


def write_two_way(df: DataFrame, target: str, unique: str, key: str, time: str, rows_per_file: int = 250_000) -> None:
    """Store ``df``, whose rows of equal ``unique`` are copies, once each, for lookups by ``key`` and by ``time``.

    Copies fall into the same range, so one shuffle both lays the rows out and drops them.  A
    key with very many rows has a range of its own and spreads over as many files as it needs.
    """
    files = max(FILES_AT_LEAST, -(-df.count() // rows_per_file))
    hashed = F.when(F.col(key).isNotNull(), _hash(key))
    values = {"key": hashed.cast("double"), "time": F.col(time).cast("double")}
    steps = df.select(*(value.alias(name) for name, value in values.items())).approxQuantile(
        list(values), [i / 2**BITS for i in range(1, 2**BITS)], 1 / 2**(BITS + 2))
    order = ["_curve", key, time, unique]
    placed = df.withColumn("_curve", _curve(*map(_rank, values.values(), steps)))
    once = placed.repartitionByRange(files, *order).dropDuplicates(order)
    path = storage.write_version(once.sortWithinPartitions(*order).drop("_curve"), target)
    ranges = df.sparkSession.read.schema(df.schema).parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(hashed).alias("lowest"), F.max(hashed).alias("highest"), F.min(time).alias("earliest"), F.max(time).alias("latest"))
    storage.write_version(ranges, f"{target}/_ranges")


def _look_up(spark: SparkSession, target: str, name: str, may_hold: Column, wanted: Column) -> DataFrame:
    """Rows of the files that may hold them; ``<target>/_lookups/<name>`` tells how many files are stored and read."""
    stored = storage.read_current(spark, target)
    files = storage.read_current(spark, f"{target}/_ranges").select("file", F.coalesce(may_hold, F.lit(False)).alias("read"))
    storage.write_version(files.agg(F.count("*").alias("files_stored"), F.count_if("read").alias("files_read")), f"{target}/_lookups/{name}")
    needed = [r["file"] for r in files.where("read").collect()]
    rows = spark.read.schema(stored.schema).parquet(*needed) if needed else stored.limit(0)
    return rows.where(wanted)


def rows_of_key(spark: SparkSession, target: str, key: str, value: str) -> DataFrame:
    """All rows whose ``key`` equals the value exactly."""
    return _look_up(spark, target, "key", _hash(F.lit(value)).between(F.col("lowest"), F.col("highest")), F.col(key) == value)


def rows_of_day(spark: SparkSession, target: str, time: str, day: dt.date) -> DataFrame:
    """All rows whose ``time`` lies on a UTC date, also those without a key."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    start, end = F.lit(start), F.lit(start + dt.timedelta(days=1))
    return _look_up(spark, target, "day", (F.col("latest") >= start) & (F.col("earliest") < end), (F.col(time) >= start) & (F.col(time) < end))
