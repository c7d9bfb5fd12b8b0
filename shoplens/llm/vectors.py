"""Vectors in blocks of bounded size, past which queries stream."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

# Given a block's rows, returns what to do with each batch of its visitors.
Meeting = Callable[[pa.Table], Callable[[pa.Table], pa.RecordBatch]]


def finite(vector: str) -> Column:
    """Whether a vector has no null or non-finite component; null for a null vector."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def usable(embeddings: DataFrame, *more: str) -> DataFrame:
    """Rows (vec_id, *more, vector), stored, with each vec_id once and all vectors of one length.

    Rows with a null id, and vectors that are null or hold a null or non-finite
    component, are left out.  Of rows that repeat an id the smallest counts;
    shorter vectors are filled up with zeros.
    """
    rows = embeddings.where(F.col("vec_id").isNotNull() & finite("embedding"))
    row = F.min(F.struct(*more, F.col("embedding").alias("vector")))
    once = stored(rows.groupBy("vec_id").agg(row.alias("row")).select("vec_id", "row.*"), "vectors")
    width = once.agg(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")).cast(once.schema["vector"].dataType)
    return once.withColumn("vector", F.concat("vector", zeros))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors as the rows of a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def share(parts: Column | int, key: str = "vec_id") -> Column:
    """A number from 0 to ``parts`` - 1 that depends on the key alone."""
    return F.pmod(F.xxhash64(key), F.lit(parts) if isinstance(parts, int) else parts).cast("int")


def rows_per_block(rows: DataFrame, total: int, most: int = 65536) -> int:
    """Block size that gives every core some blocks, and at most ``most`` rows to a block."""
    return max(1, min(most, -(-total // (3 * rows.sparkSession.sparkContext.defaultParallelism))))


def meet(rows: DataFrame, visitors: DataFrame, blocks: int, meeting: Meeting, schema: str) -> DataFrame:
    """Let every visitor (block, ...) meet the rows (block, ...) of its block.

    A task holds the rows of one block and one batch of visitors at a time,
    however many visitors a block has.
    """
    both = rows.withColumn("visits", F.lit(False)).unionByName(
        visitors.withColumn("visits", F.lit(True)), allowMissingColumns=True)
    placed = both.repartitionById(max(blocks, 1), F.col("block").cast("int")).sortWithinPartitions("block", "visits", "vec_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block, visit = [], None, None
        for batch in batches:
            at, visits = (batch[c].to_numpy(zero_copy_only=False) for c in ("block", "visits"))
            cuts = np.flatnonzero((np.diff(at) != 0) | (visits[1:] != visits[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(at)]):
                if start == end:
                    continue
                part = pa.table(batch.slice(start, end - start))
                if at[start] != block:
                    held, block, visit = [], at[start], None
                if not visits[start]:
                    held.append(part)
                elif held or visit:
                    if not visit:
                        visit, held = meeting(pa.concat_tables(held)), []
                    yield visit(part)

    return placed.mapInArrow(run, schema)
