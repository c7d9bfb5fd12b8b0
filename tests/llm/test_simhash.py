"""SimHash classes against a comparison of every pair."""

import random

import pytest
from xxhash import xxh64_intdigest

from shoplens.llm import simhash


def slow_fingerprint(text, n=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_classes(prints, distance):
    ids = sorted(prints)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


# Made-up texts: a few bases with edited, repeated, null, empty and blank rows.
def made_up_documents():
    r = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for base in range(8):
        text = [r.choice(words) for _ in range(220)]
        for _ in range(12):
            copy = list(text)
            for _ in range(r.randrange(4)):
                copy[r.randrange(len(copy))] = r.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " \n\t", "one", "One", "one two three", "É one two three four", "x " * 5000]
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("distance,parts,crowd", [(4, 3, 4096), (4, 3, 2), (4, 2, 4096), (3, 3, 1), (6, 4, 5)])
def test_classes_equal_those_of_all_pairs(spark, distance, parts, crowd):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = simhash.near_duplicates(docs, 4, distance, parts, crowd).collect()
    prints = {i: slow_fingerprint(t) for i, t in rows}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == slow_classes(prints, distance)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    twice = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d e"), (None, None), (4, "")], schema)
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(twice).collect())
    assert got == [(0, 4), (1, 1), (1, 1), (4, 4)]


def test_segments_find_every_pair_within_the_distance():
    for distance in range(1, 9):
        for parts in range(1, 6):
            cut = simhash.segments(parts, distance)
            assert sum(w for _, w, _ in cut) == 64
            assert sum(r + 1 for _, _, r in cut) == distance + 1
