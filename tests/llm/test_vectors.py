"""Hard negatives and nearest neighbours against a comparison of every pair."""

import math
import random

import pytest

from shoplens.llm import hard_negatives, nearest, vectors

SCHEMA = "vec_id long, label int, embedding array<double>, score string, vector int"


# Made-up vectors: many equal ones, ties, a few directions close together, and every kind of broken row.
def made_up_rows(seed, dims=6, n=400):
    r = random.Random(seed)
    rows = [[i, r.randrange(4), [float(r.randrange(-9, 10)) for _ in range(dims)]] for i in range(n)]
    for i in range(0, n, 3):
        rows[i][2] = rows[1][2]
        rows[i][1] = 1
    odd = [[1000, None, [1.0] * dims], [1100, 2, None], [1200, 2, [1.0, None] * 3], [1300, 2, [math.nan] * dims],
           [1400, 2, [math.inf] + [1.0] * (dims - 1)], [None, 2, [1.0] * dims], [1500, 3, [0.0] * dims], [1600, 3, []],
           [1700, 3, [4.0, 5.0]]]
    return [(*row, "x", 1) for row in rows + odd + rows[:20]]


def usable(rows):
    """Each id once, with its vector filled up to six components."""
    return {i: (label, v + [0.0] * (6 - len(v))) for i, label, v, *_ in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}


def ranked(vector, others):
    return sorted(((-sum(a * b for a, b in zip(vector, v)), i) for i, v in others.items()))


def all_negatives(rows, every, positives, negatives):
    known = {i: row for i, row in usable(rows).items() if row[0] is not None}
    for anchor, (label, vector) in known.items():
        if anchor % every:
            continue
        same = ranked(vector, {i: v for i, (of, v) in known.items() if of == label and i != anchor})[:positives]
        other = ranked(vector, {i: v for i, (of, v) in known.items() if of != label})
        for score, positive in same:
            inside = [(s, i) for s, i in other if 30 * -score <= 100 * -s <= 90 * -score][:negatives]
            yield from ((anchor, positive, n, i, -score, -s) for n, (s, i) in enumerate(inside, 1))


@pytest.mark.parametrize("seed,most", [(1, 65536), (2, 7)])
def test_hard_negatives_equal_those_of_all_pairs(spark, monkeypatch, seed, most):
    monkeypatch.setattr(hard_negatives, "rows_per_block", lambda rows, total: most)
    rows = made_up_rows(seed)
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 25 = 0", positives=3, negatives=4)
    assert sorted(map(tuple, got.collect())) == sorted(all_negatives(rows, 25, 3, 4))


def all_neighbours(rows, every, k):
    known = {i: v for i, (_, v) in usable(rows).items() if any(v)}
    return {(i, rank, j, -s) for i, v in known.items() if i % every == 0
            for rank, (s, j) in enumerate(ranked(v, {j: w for j, w in known.items() if j != i})[:k], 1)}


@pytest.mark.parametrize("most", [65536, 11])
def test_neighbours_are_all_found_when_all_buckets_are_visited(spark, monkeypatch, most):
    monkeypatch.setattr(nearest, "rows_per_block", lambda rows, total: most)
    rows = made_up_rows(3)
    got = nearest.neighbours(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 20 = 0", k=5, reach=1.0)
    assert set(map(tuple, got.collect())) == all_neighbours(rows, 20, 5)
    few = rows[:15]
    got = nearest.neighbours(spark.createDataFrame(few, SCHEMA), "vec_id % 5 = 0", k=20)
    assert set(map(tuple, got.collect())) == all_neighbours(few, 5, 20)


def test_nine_of_ten_neighbours_are_found(spark):
    r = random.Random(4)
    rows = [(i, 0, [r.gauss(0, 1) * (1 + i % 3) for _ in range(24)], "x", 1) for i in range(3000)]
    got = nearest.neighbours(spark.createDataFrame(rows, SCHEMA), "vec_id % 50 = 0", k=10)
    known, wanted = {i: v for i, _, v, *_ in rows}, set()
    for i in range(0, 3000, 50):
        wanted |= {(i, j) for _, j in ranked(known[i], {j: w for j, w in known.items() if j != i})[:10]}
    found = {(row.query_id, row.vec_id) for row in got.collect()}
    assert len(found) == len(wanted) and len(found & wanted) >= 0.9 * len(wanted)


def test_fewer_rows_than_all_are_looked_at(spark):
    r = random.Random(5)
    centres = [[r.gauss(0, 1) for _ in range(24)] for _ in range(20)]
    rows = [(i, 0, [x + r.gauss(0, 0.05) for x in centres[i % 20]], "x", 1) for i in range(2000)]
    table = vectors.usable(spark.createDataFrame(rows, SCHEMA))
    hashes = nearest.fit(table)
    buckets = [tuple(b) for b in nearest._hashed(table, hashes).groupBy("t", "code").count().collect()]
    directory = nearest.Directory(buckets, 100)
    queries = vectors.matrix(table.limit(50).toArrow()["vector"])
    least = 0.95 * (queries ** 2).sum(axis=1)
    visited = nearest._until_met(hashes, directory, 0.94)(queries, least)
    assert (visited @ directory.rows).mean() < 0.5 * 2 * 2000


def test_empty_tables_of_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(none, "vec_id % 100 = 0").count() == 0
    assert nearest.neighbours(none, "vec_id % 20 = 0").count() == 0
