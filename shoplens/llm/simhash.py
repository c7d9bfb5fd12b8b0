"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into segments.  Two fingerprints that differ in few bits
differ very little in at least one segment, so it is enough to look up, for each
segment, the values in a small Hamming ball around a fingerprint's own value and
to check the whole distance of what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected
from shoplens.llm.storage import stored

BITS = 64
SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The text's SimHash as a signed 64-bit number; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(shingle_words)))] or [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles))
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Rows (doc_id, fingerprint) of all documents, over whole texts."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        hashed, f"doc_id {id_type}, fingerprint bigint")


def segments(parts: int, distance: int) -> list[tuple[int, int, int]]:
    """(first bit, width, radius) of each segment.

    The radii and one more for each segment add up to ``distance`` + 1, so
    fingerprints within ``distance`` are within the radius in some segment.
    """
    parts = min(parts, distance + 1)
    bounds = [BITS * i // parts for i in range(parts + 1)]
    radius, more = divmod(distance + 1, parts)
    return [(bounds[i], bounds[i + 1] - bounds[i], radius - 1 + (i < more)) for i in range(parts)]


def ball(width: int, radius: int) -> list[int]:
    """All masks of ``width`` bits with at most ``radius`` of them set."""
    masks = [sum(1 << i for i in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _around(value: Column, width: int, radius: int) -> Column:
    """All values within ``radius`` bits of ``value``."""
    return F.transform(F.lit(ball(width, radius)).cast("array<bigint>"), lambda mask: value.bitwiseXOR(mask))


def links(distinct: DataFrame, distance: int = 4, parts: int = 3, crowd: int = 4096) -> DataFrame:
    """Pairs (a, b) that connect all distinct fingerprints within ``distance`` bits.

    A segment value that more than ``crowd`` fingerprints share would give pairs
    by the square of its group.  Its fingerprints are linked through midpoints
    instead: two are within ``distance`` exactly if their balls of half that
    radius meet, and all that hold the same point hang on the smallest of them.
    ``parts`` = 3 suits up to some hundred million distinct fingerprints; beyond
    that, 2 keeps the groups small for more look-ups each.
    """
    cut = segments(parts, distance)
    values = [F.shiftrightunsigned("fingerprint", start).bitwiseAND((1 << width) - 1) for start, width, _ in cut]
    tagged = [v.bitwiseOR(F.lit(i << 60)) for i, v in enumerate(values)]
    table = distinct.select(F.explode(F.array(*tagged)).alias("key"), F.col("fingerprint").alias("b"))
    around = [_around(v, width, radius) for v, (_, width, radius) in zip(tagged, cut)]
    probes = distinct.select(F.explode(F.concat(*around)).alias("key"), F.col("fingerprint").alias("a"))
    crowded = stored(table.groupBy("key").count().where(F.col("count") > crowd).select("key"), "crowded")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    if crowded.isEmpty():
        return probes.join(table, "key").where("a < b").where(near).select("a", "b")
    pairs = probes.join(table.join(crowded, "key", "left_anti"), "key").where("a < b").where(near).select("a", "b")
    return pairs.union(_midpoint_links(probes.join(crowded, "key", "left_semi").select("a").distinct(), distance))


def _midpoint_links(crowd: DataFrame, distance: int) -> DataFrame:
    """Star links between fingerprints whose balls around them share a point."""
    def points(radius: int) -> DataFrame:
        return crowd.select("a", F.explode(_around(F.col("a"), BITS, radius)).alias("point"))

    centres = points(distance // 2).groupBy("point").agg(F.min("a").alias("b"))
    return points(distance - distance // 2).join(centres, "point").where("a != b").select("a", "b")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, distance: int = 4, parts: int = 3,
                    crowd: int = 4096) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id), one per document.

    component_id is the smallest doc_id that links of at most ``distance``
    differing bits lead to.  Null, empty and blank texts have fingerprint 0 and
    are linked like any other.  Repeated rows stay repeated; other columns of
    ``documents`` are not looked at.  An empty table gives an empty result.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = connected(links(distinct.select("fingerprint"), distance, parts, crowd))
    members = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = members.join(smallest, "root").select("fingerprint", "component_id")
    classes = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
