"""Which tokens of two tokenizers end together, over a whole corpus.

Most places where tokens of both end lie behind one token on either side with the same
bytes.  These links are counted in one vector as long as the first vocabulary;
only the others are shuffled as pairs of ids.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.encoding import WHITE_SPACE, encoder
from shoplens.llm.storage import stored

# Neither tokenizer merges across the end of a word that a space and another word follow.
WORD_END = re.compile(f"(?<=[^{WHITE_SPACE}])(?= +[^ ])")
STRETCH = 100_000  # characters encoded at a time
DOCUMENTS = 500  # whose links are held at a time
SPACE_MARK = "▁"


def characters_of_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def stretches(text: str) -> Iterator[str]:
    """The text in parts of about ``STRETCH`` characters that can be encoded on their own."""
    start = 0
    while end := WORD_END.search(text, start + STRETCH):
        yield text[start:end.start()]
        start = end.start()
    yield text[start:]


class Aligner:
    """Aligns texts between a byte-level vocabulary and a sentencepiece model."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._first, self._second = encoder(byte_level), SentencePieceProcessor(model_file=pieces)
        of = characters_of_bytes()
        names = sorted(Tokenizer.from_file(byte_level).get_vocab().items(), key=lambda item: item[1])
        bytes_a = [bytes(of[c] for c in name) if all(c in of for c in name) else name.encode() for name, _ in names]
        bytes_b = [self._piece_bytes(i) for i in range(len(self._second))]
        by_bytes = {b: i for i, b in reversed(list(enumerate(bytes_b)))}
        self.equal = np.array([by_bytes.get(b, -1) for b in bytes_a])
        self.sizes = len(bytes_a), len(bytes_b)
        self._bytes = bytes_a, bytes_b
        self._lengths = [np.array([len(b) for b in side]) for side in self._bytes]
        # Every token as it is written inside a group and at the end of its side.
        self._written = [f"{i}{mark}" for n, marks in zip(self.sizes, (",|", ",;")) for i in range(n) for mark in marks]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._second.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()

    def align(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, str]]:
        """For a space and each whole text: the numbers of tokens and groups, the links, and the digest of the groups.

        A text has no tokens if it is null or empty, or if either side's don't give back its bytes.
        """
        first = self._first.encode_texts(part for text in texts if text for part in stretches(" " + text))
        for text in texts:
            numbers, links, digest, mark, whole = np.zeros(3, np.int64), [np.empty((2, 0), np.int64)], hashlib.sha256(), "", bool(text)
            for part in stretches(" " + text) if text else []:
                a, b = np.frombuffer(next(first), "<u4").astype(np.int64), self._second.encode(part[1:])
                data = part.encode()
                whole = whole and b"".join(map(self._bytes[0].__getitem__, a.tolist())) == data
                if whole := whole and b"".join(map(self._bytes[1].__getitem__, b)) == data:
                    counted, ends, groups = self._ends(a, np.array(b, np.int64))
                    numbers += counted
                    links.append(ends)
                    digest.update((mark + groups[:-1]).encode())
                    mark = groups[-1]
            yield (numbers, np.concatenate(links, axis=1), digest.hexdigest()) if whole else (numbers * 0, links[0], "")

    def _ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, str]:
        """Numbers, links (ids of both sides) and written groups of tokens; each group ends with a semicolon."""
        ends_a, ends_b = np.cumsum(self._lengths[0][a]), np.cumsum(self._lengths[1][b])
        _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        written = np.empty(len(a) + len(b), np.int64)
        before_b, before_a = np.append(0, last_b + 1), last_a + 1
        closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closes_a[last_a] = closes_b[last_b] = 1
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        written[np.arange(len(a)) + before_b[group_a]] = 2 * a + closes_a
        written[np.arange(len(b)) + before_a[group_b]] = 2 * (b + self.sizes[0]) + closes_b
        groups = "".join(map(self._written.__getitem__, written.tolist()))
        return np.array([len(a), len(b), len(last_a)]), np.stack([a[last_a], b[last_b]]), groups


@functools.cache
def aligner(byte_level: str, pieces: str) -> Aligner:
    """The aligner of this process, kept by a reused Python worker."""
    return Aligner(byte_level, pieces)


def aligned(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Each document's numbers of tokens and groups, the digest of its groups, and its links with how often each occurs.

    Links of equal tokens are kept as ids of the first vocabulary (``same``), others as pairs (``other``).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(byte_level, pieces)
        for batch in (b.slice(i, DOCUMENTS) for b in batches for i in range(0, max(len(b), 1), DOCUMENTS)):
            numbers, digests, same, other = [np.empty((0, 3), np.int64)], [], [], []
            for counted, (a, b), digest in known.align(batch["text"].to_pylist()):
                numbers.append(counted[None])
                digests.append(digest)
                equal = known.equal[a] == b
                same.append(np.unique(a[equal], return_counts=True))
                other.append(np.unique(a[~equal] * known.sizes[1] + b[~equal], return_counts=True))
            ids, n = _lists(same)
            pairs, times = _lists(other)
            sides = np.divmod(pairs.flatten().to_numpy(), known.sizes[1])
            yield pa.record_batch(
                [batch["doc_id"], *map(pa.array, np.concatenate(numbers).T), pa.array(digests, pa.string()),
                 _structs(ids, id=ids.flatten(), n=n), _structs(pairs, a=pa.array(sides[0]), b=pa.array(sides[1]), n=times)],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "same", "other"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
             "same array<struct<id:bigint,n:bigint>>, other array<struct<a:bigint,b:bigint,n:bigint>>")


def _lists(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[pa.ListArray, pa.Array]:
    """The values of each document as a list, and all their counts."""
    values, counts = (np.concatenate([np.empty(0, np.int64), *side]) for side in (zip(*counted) if counted else ((), ())))
    ends = np.cumsum([0, *(len(v) for v, _ in counted)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)), pa.array(counts)


def _structs(like: pa.ListArray, **fields: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(like.offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields)))


def _count_equal(links: DataFrame, ids: int) -> np.ndarray:
    """How often each id of the first vocabulary is linked with its equal.

    Every task adds up one vector, so no more than tasks * ids numbers are shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ids, np.int64)
        for batch in batches:
            same = batch["same"].flatten()
            np.add.at(total, same.field("id").to_numpy(), same.field("n").to_numpy())
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = np.zeros(ids, np.int64)
    for row in links.select("same").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def _sums_of_equal(links: DataFrame, counts: np.ndarray, best: np.ndarray) -> DataFrame:
    """Each document with the sum of its equal links' counts, and how many of them are the ``best`` of their second id."""
    fields = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, lengths = batch["same"].flatten(), batch["same"].value_lengths().to_numpy()
            ids, n = same.field("id").to_numpy(), same.field("n").to_numpy()
            ends = np.cumsum(lengths)
            columns = [np.insert(np.cumsum(n * v[ids]), 0, 0) for v in (best, counts)]
            sums = [pa.array(c[ends] - c[ends - lengths]) for c in columns]
            yield pa.record_batch([*(batch[f] for f in fields), *sums], [*fields, "n_best", "count_sum"])

    types = {f.name: f.dataType.simpleString() for f in links.schema}
    return links.select(*fields, "same").mapInArrow(
        run, ", ".join(f"{f} {types[f]}" for f in fields) + ", n_best bigint, count_sum bigint")


def alignment(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Rows (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256), one per document.

    Places where tokens of both tokenizers end cut a space and the text into groups;
    the two tokens that end a group are linked.  A pair's count is the number of its
    links in all documents.  ``n_best`` links have the highest count of their second
    id; ``count_sum`` adds up the counts of a document's links.

    Null and empty texts, and those whose tokens don't give back their bytes, have no
    tokens: zeros and an empty digest.  Repeated rows count and are returned each time;
    null ids stay; other columns aren't looked at; an empty table gives no rows.
    """
    known, spark = aligner(byte_level, pieces), documents.sparkSession
    links = stored(aligned(documents, byte_level, pieces).withColumn("row", F.monotonically_increasing_id()), "links")
    counts = _count_equal(links, len(known.equal))
    pairs = stored(links.select(F.inline("other")).groupBy("a", "b").agg(F.sum("n").alias("count")), "pairs")

    # Highest count of each second id: one number per id of the vocabulary.
    highest = np.zeros(known.sizes[1], np.int64)
    has_equal = known.equal >= 0
    np.maximum.at(highest, known.equal[has_equal], counts[has_equal])
    for row in pairs.groupBy("b").agg(F.max("count").alias("count")).collect():
        highest[row["b"]] = max(highest[row["b"]], row["count"])
    best = (has_equal & (counts == highest[known.equal])).astype(np.int64)
    base = _sums_of_equal(links, counts, best)

    tops = F.broadcast(spark.createDataFrame(list(enumerate(highest.tolist())), "b bigint, highest bigint"))
    marked = pairs.join(tops, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("int").alias("top"))
    others = links.select("row", F.inline("other")).join(marked, ["a", "b"]).groupBy("row").agg(
        F.sum(F.col("n") * F.col("top")).alias("more_best"), F.sum(F.col("n") * F.col("count")).alias("more_counts"))
    return base.join(others, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_counts", F.lit(0))).alias("count_sum"), "groups_sha256")
