"""Exactly-once, restartable sink for ``foreachBatch``.

Every micro-batch is written to ``target/batch=<id>/attempt=<uuid>``; the
attempt counts once Spark's job commit has written ``_SUCCESS``.  When a
restarted query replays a batch whose output was already committed (a stop
between the output commit and the checkpoint commit), the write is skipped,
so no batch is stored twice.  Together with the query checkpoint (source
offsets and operator state) this gives each input row exactly one effect.

Outputs that update earlier keys (running aggregates, recomputed sessions)
are read back as "latest batch per key".
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources import storage

BATCH_COL = "_batch"


class VersionedBatchSink:
    def __init__(self, target: str, partition_by: Sequence[str] = ()):
        self.target = target.rstrip("/")
        self.partition_by = list(partition_by)

    def _batch_dir(self, batch_id: int) -> str:
        return f"{self.target}/batch={batch_id:09d}"

    def committed(self, spark: SparkSession, batch_id: int) -> str | None:
        bdir = self._batch_dir(batch_id)
        for d in storage.list_dirs(spark, bdir):
            if d.startswith("attempt=") and storage.is_committed(spark, f"{bdir}/{d}"):
                return f"{bdir}/{d}"
        return None

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Store one micro-batch unless it is already committed; True if written."""
        if self.committed(df.sparkSession, batch_id):
            return False
        w = df.write.mode("errorifexists")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(f"{self._batch_dir(batch_id)}/attempt=a{uuid.uuid4().hex}")
        return True

    def committed_paths(self, spark: SparkSession, before: int | None = None) -> list[tuple[int, str]]:
        out = []
        for d in storage.list_dirs(spark, self.target):
            if not d.startswith("batch="):
                continue
            n = int(d.split("=", 1)[1])
            if before is not None and n >= before:
                continue
            p = self.committed(spark, n)
            if p:
                out.append((n, p))
        return out

    def read(self, spark: SparkSession, schema, before: int | None = None) -> DataFrame:
        """All committed rows, with the batch number in ``_batch``.

        The committed attempt folders are read as one table below the sink's
        folder, so ``batch`` (and any ``partition_by`` column) are partition
        columns that filters can prune on.
        """
        parts = self.committed_paths(spark, before)
        if self.partition_by:
            # A batch without rows has no partition folders; leave it out so
            # every path read has the same partition layout.
            key = f"{self.partition_by[0]}="
            parts = [(n, p) for n, p in parts if any(d.startswith(key) for d in storage.list_dirs(spark, p))]
        if not parts:
            return spark.createDataFrame([], schema).withColumn(BATCH_COL, F.lit(0).cast("long"))
        df = spark.read.option("basePath", self.target).schema(schema).parquet(*[p for _, p in parts])
        names = [f.name for f in spark.createDataFrame([], schema).schema.fields]
        return df.select(*names, F.col("batch").cast("long").alias(BATCH_COL))

    def read_batch(self, spark: SparkSession, schema, batch_id: int) -> DataFrame:
        """The committed rows of one batch (empty if it is not committed)."""
        p = self.committed(spark, batch_id)
        if p is None or (self.partition_by and not any(
                d.startswith(f"{self.partition_by[0]}=") for d in storage.list_dirs(spark, p))):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(p)

    def read_latest(self, spark: SparkSession, schema, keys: Sequence[str]) -> DataFrame:
        """Rows of the newest batch that wrote each key (running results)."""
        df = self.read(spark, schema)
        w = Window.partitionBy(*keys)
        return df.withColumn("_last", F.max(BATCH_COL).over(w)).filter(F.col(BATCH_COL) == F.col("_last")).drop(
            "_last", BATCH_COL)
