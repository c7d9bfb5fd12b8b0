"""Streaming ingestion of session files as they land.

Files landing in a folder are picked up by a file stream; each micro-batch
keeps one row per session_id and drops sessions already stored by earlier
batches (or by any earlier load into the same target), then commits through
``VersionedBatchSink``.  The checkpoint records which files were consumed, so a
restart resumes with the next file and a replayed batch is not stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.frames import distinct_by
from shoplens.sources.schemas import SESSIONS_DDL
from shoplens.streaming.sinks import VersionedBatchSink



def ingest_session_files(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         glob: str = "*.parquet", files_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    """Consume every file now in ``landing`` into ``target``; return the stored table."""
    sink = VersionedBatchSink(target)

    def handle(batch: DataFrame, n: int) -> None:
        rows = distinct_by(batch, "session_id")
        stored = sink.read(batch.sparkSession, SESSIONS_DDL, before=n)
        rows = rows.join(stored.select("session_id"), "session_id", "left_anti")
        sink.write(rows, n)

    stream = (spark.readStream.schema(SESSIONS_DDL).option("pathGlobFilter", glob)
              .option("maxFilesPerTrigger", str(files_per_batch)).format(fmt).load(landing))
    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return sink.read(spark, SESSIONS_DDL).drop("_batch")
