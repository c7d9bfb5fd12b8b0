"""Nearest neighbours by multiprobe p-stable hashing.

Every table hashes a vector's direction with projections on random, mutually
orthogonal axes, each cut into intervals of equal width.  A query doesn't only look
into its own bucket: for all buckets the chance that a neighbour fell there
follows from the query's own projections, and buckets are visited from the likeliest
down.  A first short visit finds a score that all true neighbours reach; the second
goes on until the chance of having met them is as high as asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.llm.vectors import matrix, meet, rows_per_block, share, usable

SMALLEST_CLASS = 15  # vectors shorter than 2^-15 of the longest share one class
GRID = np.linspace(-8, 8, 4097)
NORMAL = np.array([(1 + erf(z / sqrt(2))) / 2 for z in GRID])
PRODUCTS = 4_000_000  # scores held at a time


@dataclass
class Hashes:
    """Fitted hash functions: per table its axes and, per axis, the places of the cuts."""

    axes: np.ndarray  # table, dimension, function
    cuts: np.ndarray  # table, cut, function
    longest: float

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """A bucket code for every table and vector; the vectors' length classes are part of it."""
        lengths = np.linalg.norm(vectors, axis=1)
        short = np.clip(np.floor(np.log2(self.longest / lengths)), 0, SMALLEST_CLASS).astype(np.int64)
        places = np.einsum("nd,tdf->tnf", vectors / lengths[:, None], self.axes, optimize=True)
        slots = (places[:, :, None] > self.cuts[:, None]).sum(axis=2)
        return (slots @ self._powers()) * (SMALLEST_CLASS + 1) + short

    def _powers(self) -> np.ndarray:
        return (self.cuts.shape[1] + 1) ** np.arange(self.cuts.shape[2])

    def chances(self, table: int, codes: np.ndarray, queries: np.ndarray, cosine: np.ndarray) -> np.ndarray:
        """Log chance, per query and bucket, that a vector at this cosine from the query lies in the bucket."""
        at = queries @ self.axes[table]
        spread = np.sqrt(np.maximum((1 - cosine[:, None] ** 2) * (1 - at ** 2) / max(queries.shape[1] - 1, 1), 1e-12))
        z = (self.cuts[table][None] - (cosine[:, None] * at)[:, None]) / spread[:, None]
        below = np.interp(z, GRID, NORMAL)
        edge = np.zeros((len(queries), 1, at.shape[1]))
        inside = np.log(np.maximum(np.diff(below, axis=1, prepend=edge, append=edge + 1), 1e-12))
        slots = codes[:, None] // (SMALLEST_CLASS + 1) // self._powers() % (self.cuts.shape[1] + 1)
        return sum(inside[:, slots[:, f], f] for f in range(at.shape[1]))


def fit(vectors: DataFrame, tables: int = 2, functions: int = 8, intervals: int = 3, width: float = 1.0,
        sample: int = 10_000, seed: int = 7) -> Hashes:
    """Hash functions whose intervals are ``width`` standard deviations wide around the mean projection.

    Mean and deviation are those of the ``sample`` rows with the lowest hashes of their ids.
    """
    longest = vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0] or 1.0
    rows = vectors.orderBy(F.xxhash64("vec_id")).limit(sample).select("vector").toArrow()["vector"]
    seen = matrix(rows) if len(rows) else np.ones((1, 1))
    seen = seen / np.linalg.norm(seen, axis=1, keepdims=True)
    dims, r = seen.shape[1], np.random.default_rng(seed)
    functions = min(functions, dims)
    axes, waiting = [], np.empty((dims, 0))
    for _ in range(tables):
        if waiting.shape[1] < functions:
            waiting = np.linalg.qr(r.standard_normal((dims, dims)))[0]
        axes.append(waiting[:, :functions])
        waiting = waiting[:, functions:]
    places = np.stack([seen @ a for a in axes])
    steps = width * (np.arange(1, intervals) - intervals / 2)
    cuts = places.mean(axis=1)[:, None] + steps[:, None] * places.std(axis=1)[:, None]
    return Hashes(np.stack(axes), cuts, longest)


class Directory:
    """All buckets in use, and the blocks that hold their rows; at most tables * classes * intervals^functions."""

    def __init__(self, buckets: list[tuple[int, int, int]], size: int):
        """``buckets``: table, code and number of rows.

        A block holds buckets of one table, so that no vector is in it twice; a bucket
        of more than ``size`` rows gets blocks of its own.
        """
        self.table, self.code, self.rows = np.array(sorted(buckets), np.int64).reshape(-1, 3).T
        self.first, self.parts = np.zeros(len(self.rows), np.int64), -(-self.rows // size)
        block, held = 0, 0
        for i, rows in enumerate(self.rows.tolist()):
            if held and (held + rows > size or self.table[i] != self.table[i - 1]):
                block, held = block + 1, 0
            self.first[i] = block
            held += rows
            if rows > size:
                block, held = block + int(self.parts[i]), 0
        self.blocks = block + (held > 0)
        self.starts = np.searchsorted(self.table, np.arange(self.table.max(initial=-1) + 2))

    def find(self, table: int, codes: np.ndarray) -> np.ndarray:
        start, end = self.starts[table:table + 2]
        return start + np.searchsorted(self.code[start:end], codes)


def _hashed(vectors: DataFrame, hashes: Hashes) -> DataFrame:
    """Rows (table, code) of every vector in every table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes = hashes.codes(matrix(batch["vector"]))
                tables = np.repeat(np.arange(len(codes)), codes.shape[1])
                yield pa.record_batch([pa.array(tables), pa.array(codes.ravel())], ["t", "code"])

    return vectors.select("vector").mapInArrow(run, "t bigint, code bigint")


def _placed(vectors: DataFrame, hashes: Hashes, directory: Directory) -> DataFrame:
    """Every vector once per table, with its bucket and block; big buckets are dealt over their blocks by id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, codes in enumerate(hashes.codes(matrix(batch["vector"])) if len(batch) else []):
                bucket = directory.find(table, codes)
                block = directory.first[bucket] + batch["deal"].to_numpy() % directory.parts[bucket]
                yield pa.record_batch([pa.array(block), pa.array(bucket), batch["vec_id"], batch["vector"]],
                                      ["block", "bucket", "vec_id", "vector"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("vec_id", "vector", share(1 << 30).alias("deal")).mapInArrow(
        run, f"block bigint, bucket bigint, vec_id bigint, vector {kind}")


def _likeliest(hashes: Hashes, directory: Directory, rows: int):
    """Choose, in each table, the likeliest buckets that together hold ``rows`` vectors."""
    def choose(queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        visited = np.zeros((len(queries), len(directory.code)), bool)
        for table in range(len(hashes.axes)):
            buckets = np.flatnonzero(directory.table == table)
            codes, held = directory.code[buckets], directory.rows[buckets]
            chances = hashes.chances(table, codes, _unit(queries), np.full(len(queries), 0.5))
            chances -= codes % (SMALLEST_CLASS + 1)  # short vectors score less
            order = np.argsort(-chances, axis=1)
            query, at = np.nonzero(np.cumsum(held[order], axis=1) - held[order] < rows)
            visited[query, buckets[order[query, at]]] = True
        return visited
    return choose


def _until_met(hashes: Hashes, directory: Directory, reach: float):
    """Choose as many buckets as it takes to meet a vector that scores ``least``, in one table or
    another, with the chance ``reach``; all buckets where ``least`` is unknown."""
    each = 1 - (1 - reach) ** (1 / len(hashes.axes)) if reach < 1 else np.inf
    classes = directory.code % (SMALLEST_CLASS + 1)

    def choose(queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        visited = np.zeros((len(queries), len(directory.code)), bool)
        needed = least / np.linalg.norm(queries, axis=1) / hashes.longest
        for table, short in sorted(set(zip(directory.table.tolist(), classes.tolist()))):
            buckets = np.flatnonzero((directory.table == table) & (classes == short))
            cosines = needed * 2.0 ** short
            chances = hashes.chances(table, directory.code[buckets], _unit(queries), np.clip(cosines, 0, 1))
            order = np.argsort(-chances, axis=1)
            chances = np.exp(np.take_along_axis(chances - chances.max(axis=1, keepdims=True), order, axis=1))
            met = np.cumsum(chances, axis=1)
            take = (met - chances < each * met[:, -1:]) & (cosines <= 1 + 1e-6)[:, None]
            query, at = np.nonzero(take | np.isneginf(least)[:, None])
            visited[query, buckets[order[query, at]]] = True
        return visited
    return choose


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _routed(queries: DataFrame, directory: Directory, choose) -> DataFrame:
    """A row for every query and block it visits, with the buckets to look into there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                query, bucket = np.nonzero(choose(matrix(part["vector"]), part["least"].to_numpy()))
                # A bucket in several blocks is visited in each of them.
                parts = directory.parts[bucket]
                query, bucket = np.repeat(query, parts), np.repeat(bucket, parts)
                block = directory.first[bucket] + np.arange(len(bucket)) - np.repeat(np.cumsum(parts) - parts, parts)
                cuts = np.flatnonzero((np.diff(query, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
                lists = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(bucket)), pa.int32()), pa.array(bucket))
                rows = part.take(pa.array(query[cuts]))
                yield pa.record_batch([pa.array(block[cuts]), rows["vec_id"], rows["vector"], rows["least"], lists],
                                      ["block", "vec_id", "vector", "least", "buckets"])

    kind = queries.schema["vector"].dataType.simpleString()
    return queries.select("vec_id", "vector", "least").mapInArrow(
        run, f"block bigint, vec_id bigint, vector {kind}, least double, buckets array<bigint>")


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties by the smaller id."""
    order = np.lexsort((ids, -scores, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < k]


def _search(k: int):
    """What queries do in a block: score all distinct vectors of the buckets they look into."""
    def meeting(block: pa.Table):
        ids, bucket, vectors = block["vec_id"].to_numpy(), block["bucket"].to_numpy(), matrix(block["vector"])
        # Equal vectors are scored once; their ids follow one another.
        _, same = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_inverse=True)
        order = np.lexsort((ids, same, bucket))
        ids, bucket, same = ids[order], bucket[order], same[order]
        first = np.flatnonzero((np.diff(bucket, prepend=-1) != 0) | (np.diff(same, prepend=-1) != 0))
        copies = np.diff(np.append(first, len(ids)))
        vectors, bucket = vectors[order[first]], bucket[first]

        def visit(queries: pa.Table) -> pa.RecordBatch:
            asked, own, least = matrix(queries["vector"]), queries["vec_id"].to_numpy(), queries["least"].to_numpy()
            lists = queries["buckets"].combine_chunks()
            looks, who = lists.flatten().to_numpy(), np.repeat(np.arange(len(own)), lists.value_lengths().to_numpy())
            order = np.argsort(looks, kind="stable")
            looks, who = looks[order], who[order]
            found, waiting = [np.empty((3, 0))], 0
            for start, end in zip(*_runs(looks)):
                left, right = np.searchsorted(bucket, looks[start]), np.searchsorted(bucket, looks[start], "right")
                for at in range(start, end if left < right else start, max(1, PRODUCTS // max(1, right - left))):
                    some = who[at:min(end, at + max(1, PRODUCTS // (right - left)))]
                    scores = asked[some] @ vectors[left:right].T
                    q, v = np.nonzero(scores >= least[some][:, None])
                    found.append(np.stack([some[q], v + left, scores[q, v]]))
                    waiting += len(q)
                    if waiting > PRODUCTS:
                        found = [shortened(np.concatenate(found, axis=1))]
                        waiting = found[0].shape[1]
            q, v, _ = shortened(np.concatenate(found, axis=1)).astype(np.int64)
            exact = np.concatenate([(asked[q[i:i + 65536]] * vectors[v[i:i + 65536]]).sum(axis=1)
                                    for i in range(0, max(len(q), 1), 65536)])
            times = np.minimum(copies[v], k + 1)
            place = np.repeat(first[v] - np.cumsum(times) + times, times) + np.arange(times.sum())
            q, exact = np.repeat(q, times), np.repeat(exact, times)
            other = ids[place] != own[q]
            q, place, exact = q[other], place[other], exact[other]
            keep = _best(q, ids[place], exact, k)
            return pa.record_batch([pa.array(own[q[keep]]), pa.array(ids[place[keep]]), pa.array(exact[keep])],
                                   ["query_id", "vec_id", "score"])

        def shortened(found: np.ndarray) -> np.ndarray:
            """Of what was found so far, what can still be among the best; a query's own vector may be one of it."""
            q, v, scores = found
            return found[:, _best(q, ids[first[v.astype(np.int64)]], scores, k + 1)]

        return visit
    return meeting


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal values."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return starts, np.append(starts[1:], len(values))


def neighbours(embeddings: DataFrame, queries: str, k: int = 20, reach: float = 0.94, first_rows: int = 500,
               **hashing) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): each query's ``k`` nearest found, by inner product.

    ``embeddings`` holds vec_id and embedding; ``queries`` is a condition on them.  A true
    neighbour is found with a chance of about ``reach``; all rows are found where
    there are not more than ``k``.  A query isn't its own neighbour; equal scores come in
    the order of vec_id.

    Vectors that are null, zero, or hold a null or non-finite component take no part,
    nor do rows without an id; of rows that repeat an id the smallest counts; an
    empty table gives no rows.  Other columns aren't looked at.
    """
    vectors = usable(embeddings).where(F.exists("vector", lambda x: x != 0))
    hashes = fit(vectors, **hashing)
    buckets = [tuple(r) for r in _hashed(vectors, hashes).groupBy("t", "code").count().collect()]
    directory = Directory(buckets, rows_per_block(vectors, sum(b[2] for b in buckets)))
    rows, schema = _placed(vectors, hashes, directory), "query_id bigint, vec_id bigint, score double"
    asked = vectors.where(queries).withColumn("least", F.lit(float("-inf")))

    def search(asking: DataFrame, choose) -> DataFrame:
        return meet(rows, _routed(asking, directory, choose), directory.blocks, _search(k), schema)

    near = stored(_nearest(search(asked, _likeliest(hashes, directory, first_rows)), k), "first_neighbours")
    # A shade less than the k-th score found, for rounding.
    reached = near.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), (F.col("score") - F.abs("score") * 1e-9).alias("reached"))
    asked = asked.join(reached, "vec_id", "left").withColumn("least", F.coalesce("reached", "least"))
    more = search(asked, _until_met(hashes, directory, reach))
    return _nearest(near.drop("rank").union(more), k).select("query_id", "rank", "vec_id", "score")


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of what the tables and blocks gave, each vector once."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
