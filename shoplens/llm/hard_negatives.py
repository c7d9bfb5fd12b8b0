"""Hard negatives by a vertical scan of columnar vectors (BOND).

Vectors lie in blocks, one column per dimension.  An anchor reads the dimensions
in the order of its own magnitudes, largest first.  After each few of them, the
least and most that the remaining ones can add bound every row's score, and rows
that can no longer enter a result leave the candidate bitmap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.llm.vectors import matrix, meet, rows_per_block, share, usable

STEP = 8  # dimensions read between two looks at the bounds
PILOTS = 512  # rows scored in full first, to know a score that must be beaten
LABEL_GROUPS = 1024


class Columns:
    """A block's vectors by dimension, with the least and most value of each."""

    def __init__(self, vectors: np.ndarray):
        self.values = np.ascontiguousarray(vectors.T)
        self.least, self.most = (f(self.values, axis=1, initial=0) for f in (np.min, np.max))

    def scan(self, query: np.ndarray, start: int, end: int, windows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows from ``start`` to ``end`` and their scores, among them the ``k`` highest inside each window (low, high)."""
        pilots = query @ self.values[:, start:min(end, start + PILOTS)]
        low = min(_beaten(pilots, *window, k) for window in windows)
        high = windows[:, 1].max()
        order = np.argsort(-np.abs(query), kind="stable")
        ends = np.sort([query * self.least, query * self.most], axis=0)[:, order]
        left = np.append(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1)), axis=1)
        rows, scores = None, np.zeros(end - start)
        for done in range(0, len(order), STEP):
            dims = order[done:done + STEP]
            columns = self.values[dims, start:end] if rows is None else self.values[dims[:, None], rows]
            scores = scores + query[dims] @ columns
            least, most = left[:, min(done + STEP, len(order))]
            candidates = (scores + most >= low) & (scores + least <= high)
            if np.count_nonzero(candidates) < 0.7 * len(scores) or done + STEP >= len(order):
                rows = np.flatnonzero(candidates) + start if rows is None else rows[candidates]
                scores = scores[candidates]
        return np.arange(start, end) if rows is None else rows, scores


def _beaten(scores: np.ndarray, low: float, high: float, k: int) -> float:
    """The k-th highest of the scores inside the window, or its lower end."""
    inside = scores[(scores >= low) & (scores <= high)]
    return low if len(inside) < k else np.partition(inside, -k)[-k]


def _nearest(same_label: bool, k: int):
    """What anchors do in a block: find the ``k`` best rows of their own label, or of others inside each window."""
    def meeting(block: pa.Table):
        block = block.sort_by([("label", "ascending"), ("vec_id", "ascending")])
        ids, labels = (block[c].to_numpy() for c in ("vec_id", "label"))
        columns = Columns(matrix(block["vector"]))

        def visit(anchors: pa.Table) -> pa.RecordBatch:
            found = [[], [], []]
            wanted = [[[-np.inf, np.inf]]] * len(anchors) if same_label else anchors["windows"].to_pylist()
            for anchor, label, query, windows in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(),
                                                     matrix(anchors["vector"]), wanted):
                first, last = np.searchsorted(labels, label), np.searchsorted(labels, label, "right")
                windows = np.array(windows, float)
                for start, end in [(first, last)] if same_label else [(0, first), (last, len(ids))]:
                    if start == end:
                        continue
                    rows, scores = columns.scan(query, start, end, windows, k + same_label)
                    best = np.zeros(len(rows), bool)
                    for low, high in windows:
                        inside = np.flatnonzero((scores >= low) & (scores <= high) & (ids[rows] != anchor))
                        best[inside[np.lexsort((ids[rows[inside]], -scores[inside]))[:k]]] = True
                    found[0].append(np.full(best.sum(), anchor))
                    found[1].append(ids[rows[best]])
                    found[2].append(scores[best])
            columns_out = [np.concatenate(f).astype(np.int64) if f else np.empty(0, np.int64) for f in found]
            return pa.record_batch([pa.array(c) for c in columns_out], ["anchor_id", "vec_id", "score"])
        return visit
    return meeting


FOUND = "anchor_id bigint, vec_id bigint, score bigint"


def _first(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The first ``k`` rows of each key by score, ties by the smaller vec_id, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(embeddings: DataFrame, anchors: str, positives: int = 5, negatives: int = 10,
         least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``embeddings`` holds vec_id, label and embedding; ``anchors`` is a condition on
    them.  Scores are inner products, exact up to 2^53, of integer components.  An
    anchor's positives are the highest-scored other rows of its label.  For each,
    the highest-scored rows of other labels whose score lies between the two
    percentages of the positive's are its hard negatives.  Equal scores come in the
    order of vec_id.

    Rows with a null id or label, or a vector that is null or holds a null or
    non-finite component, take no part; of rows that repeat an id the smallest
    counts; an empty table gives no rows.  Other columns aren't looked at.
    """
    rows = usable(embeddings.where("label IS NOT NULL"), "label")
    group = F.pmod(F.hash("label"), F.lit(LABEL_GROUPS))
    sizes = {r["g"]: r["count"] for r in rows.groupBy(group.alias("g")).count().collect()}
    size, places, next_block = rows_per_block(rows, sum(sizes.values())), [], 0
    for g, count in sorted(sizes.items()):
        places.append((g, next_block, -(-count // size)))
        next_block += places[-1][2]
    places = F.broadcast(rows.sparkSession.createDataFrame(places, "g int, first int, blocks int"))
    placed = rows.join(places, group == F.col("g")).drop("g")
    blocks = placed.withColumn("block", F.col("first") + share(F.col("blocks"))).drop("first", "blocks")

    own = F.explode(F.sequence("first", F.expr("first + blocks - 1")))
    queries = placed.where(anchors)
    near = meet(blocks, queries.withColumn("block", own).drop("first", "blocks"), next_block,
                _nearest(True, positives), FOUND)
    chosen = stored(_first(near, positives, "anchor_id").drop("rank"), "positives")

    low, high = (F.col("score").cast("decimal(20,0)") * p / 100 for p in (least_percent, most_percent))
    window = F.array(F.ceil(low).cast("double"), F.floor(high).cast("double"))
    windows = chosen.where(low <= high).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(max(next_block - 1, 0))))
    visits = queries.drop("first", "blocks").join(windows, "vec_id").withColumn("block", everywhere)
    far = meet(blocks, visits, next_block, _nearest(False, negatives), FOUND)

    pairs = far.join(chosen.select("anchor_id", F.col("vec_id").alias("positive_id"),
                                   F.col("score").alias("positive_score"), low.alias("low"), high.alias("high")), "anchor_id")
    kept = _first(pairs.where(F.col("score").between(F.col("low"), F.col("high"))), negatives, "anchor_id", "positive_id")
    return kept.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                       F.col("score").alias("negative_score"))
