"""Documents packed into training sequences as a cutting-stock problem.

Documents longer than a sequence are cut into whole sequences and a rest.  The
histogram of the rests is the demand of a cutting-stock problem: which mixes of
lengths fill a sequence, and how often is each used?  A linear program over such
patterns answers that; new patterns come from a knapsack over the program's
prices until none would improve it.  Documents of equal length are then ranked,
and the ranks take the places that the rounded patterns offer.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.encoding import ID_BYTES, encoder
from shoplens.llm.storage import stored

GRAIN = 8  # lengths are planned in steps of so many tokens

Pattern = dict[int, int]


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Worth and counts of the most valuable mix of ascending ``sizes`` within ``capacity``."""
    worth, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fitting = int(np.searchsorted(sizes, room, "right"))
        values = prices[:fitting] + worth[room - sizes[:fitting]]
        best = int(values.argmax())
        if values[best] > worth[room - 1]:
            worth[room], choice[room] = values[best], best
        else:
            worth[room] = worth[room - 1]
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= int(sizes[choice[room]])
    return float(worth[capacity]), counts


def cutting_plan(demand: dict[int, int], capacity: int, tolerance: float = 0.005) -> list[tuple[Pattern, int]]:
    """Patterns (size: count) with the number of sequences that use each; together they meet ``demand`` exactly.

    Columns are added until the program is within ``tolerance`` of its optimum.
    The plan's size depends on the number of different sizes alone.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0), np.int64)
    if not len(sizes):
        return []
    left = np.array([demand[int(s)] for s in sizes], np.int64)
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    used = inverse @ left
    while True:
        worth, column = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if worth <= 1 + tolerance:
            break
        change = inverse @ column
        ratios = np.full(len(used), np.inf)
        np.divide(used, change, out=ratios, where=change > 1e-9)
        leaving = int(ratios.argmin())
        step = ratios[leaving]
        used = np.maximum(used - step * change, 0)
        used[leaving] = step
        pivot = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, pivot)
        inverse[leaving] = pivot
        columns[:, leaving] = column
    plan = []
    for column, times in zip(columns.T.astype(np.int64), np.floor(used + 1e-6).astype(np.int64)):
        if times := int(min(times, *(left[column > 0] // column[column > 0]))):
            plan.append(({int(s): int(n) for s, n in zip(sizes, column) if n}, times))
            left -= times * column
    while left.any():  # what rounding left over, the largest first
        room, column = capacity, np.zeros_like(left)
        for i in np.flatnonzero(left)[::-1]:
            column[i] = min(left[i], room // sizes[i])
            room -= int(column[i] * sizes[i])
        times = int((left[column > 0] // column[column > 0]).min())
        plan.append(({int(s): int(n) for s, n in zip(sizes, column) if n}, times))
        left -= times * column
    return plan


def places(plan: list[tuple[Pattern, int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By size: the first rank of each run of places, its places per sequence, its first sequence."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for pattern, times in plan:
        for size, count in pattern.items():
            runs.setdefault(size, []).append((taken.get(size, 0), count, sequence))
            taken[size] = taken.get(size, 0) + count * times
        sequence += times
    return {size: tuple(np.array(c, np.int64) for c in zip(*rows)) for size, rows in runs.items()}


def pieces(documents: DataFrame, vocabulary: str, length: int, end_id: int) -> DataFrame:
    """Whole texts encoded, ended by ``end_id`` and cut into full sequences and a rest."""
    end = int(end_id).to_bytes(ID_BYTES, "little")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = (t.as_py() for t in batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(vocabulary).encode_texts(texts, special=True)):
                ids += end
                for at in range(0, len(ids), length * ID_BYTES):
                    part = ids[at:at + length * ID_BYTES]
                    rows.append((doc_id, at // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part), len(ids) // ID_BYTES))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, ", ".join(f"{n} long" for n in names))


def pack(documents: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1, buckets: int = 256) -> DataFrame:
    """Rows (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset), one per piece.

    Every id of a document and its end id lie in exactly one piece, and the
    pieces of a sequence follow one another without gaps from offset 0.  A null
    or empty text is a piece of its end id alone; repeated rows are packed as
    often as they occur.  Equal lengths are ranked in ``buckets`` groups side by
    side, so a length that very many documents share needs no large task.
    """
    size = F.ceil(F.col("length") / GRAIN).cast("long")
    cut = stored(pieces(documents, vocabulary, length, end_id).withColumn("size", size).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets))), "pieces")
    counts = cut.groupBy("size", "bucket").count()
    demand = {r["size"]: r["sum(count)"] for r in counts.groupBy("size").sum("count").collect()}  # length / GRAIN rows
    capacity = length // GRAIN
    full = demand.pop(capacity, 0)
    offers = places([*cutting_plan(demand, capacity), *([({capacity: 1}, full)] if full else [])])

    before = Window.partitionBy("size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("size", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    order = Window.partitionBy("size", "bucket").orderBy(F.desc("length"), "doc_id", "start")
    ranked = cut.withColumn("rank", F.row_number().over(order) - 1).join(earlier, ["size", "bucket"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ranks = (batch[c].to_numpy(zero_copy_only=False) for c in ("size", "rank"))
            sequence = np.zeros(len(sizes), np.int64)
            for each in np.unique(sizes).tolist():
                of = np.flatnonzero(sizes == each)
                first, per_sequence, start = offers[each]
                run = np.searchsorted(first, ranks[of], "right") - 1
                sequence[of] = start[run] + (ranks[of] - first[run]) // per_sequence[run]
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence)], [*batch.schema.names[:5], "sequence_id"])

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    found = ranked.select(*columns, "size", (F.col("rank") + F.col("earlier")).alias("rank")).mapInArrow(
        placed, ", ".join(f"{c} long" for c in [*columns, "sequence_id"]))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start").rowsBetween(
        Window.unboundedPreceding, -1)
    return found.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
