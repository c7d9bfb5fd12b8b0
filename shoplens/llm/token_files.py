"""Token ids in binary files of patched frame-of-reference blocks.

A file holds the ids of many documents, one after another, in blocks of 256.
From each id of a block its minimum is subtracted, and the rest is packed in the
number of bits that most ids of the block need.  The bits above that of the few
larger ones stand in an exception list behind the packed values.

    magic | blocks | block starts | doc ids | doc ends | numbers of blocks and docs, magic

A block is its minimum (4 bytes), its width (1), the number of its exceptions
(2), 64-bit words of packed values, the exceptions' places (1 each) and their
upper parts (4 each).  All numbers are little-endian.  Since every block's start
is known, any stretch of ids can be read without what lies before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.encoding import ID_BYTES, encoder
from shoplens.llm.storage import new_file_dir, new_file_name, open_store, stored

MAGIC = b"TOKPFOR1"
BLOCK = 256
HEAD = 7
FOOT = 16 + len(MAGIC)
TOGETHER = 4096  # blocks packed or read at a time
NO_ID = -(1 << 63)  # stands for a null doc_id


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 256 numbers below 2**width as rows of 4 * width 64-bit words."""
    lanes = values.astype("<u8").reshape(-1, 64).T.copy()
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for i in range(64 if width else 0):
        word, bit = divmod(i * width, 64)
        words[word] |= lanes[i] << np.uint64(bit)
        if bit + width > 64:
            words[word + 1] |= lanes[i] >> np.uint64(64 - bit)
    return words.T.reshape(len(values), 4 * width)


def unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The rows of 256 numbers that ``pack`` was given."""
    words = words.reshape(-1, width).T.copy()
    values = np.zeros((64, words.shape[1]), "<u8")
    for i in range(64):
        word, bit = divmod(i * width, 64)
        values[i] = words[word] >> np.uint64(bit)
        if bit + width > 64:
            values[i] |= words[word + 1] << np.uint64(64 - bit)
    return (values & np.uint64((1 << width) - 1)).T.reshape(-1, BLOCK)


def _scatter(out: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> None:
    out[starts[:, None] + np.arange(rows.shape[1])] = rows


def encode_blocks(ids: np.ndarray, percentile: int = 90) -> tuple[bytes, np.ndarray]:
    """Blocks of ``ids`` (a multiple of 256 of them) as bytes, and each block's length."""
    blocks = ids.reshape(-1, BLOCK).astype("<u4")
    low = blocks.min(axis=1)
    above = blocks - low[:, None]
    common = np.partition(above, BLOCK * percentile // 100, axis=1)[:, BLOCK * percentile // 100]
    widths = np.frexp(common.astype(float))[1].astype(np.int64)
    over = above.astype("<u8") >> widths[:, None].astype("<u8")
    where, places = np.nonzero(over)
    outliers = np.bincount(where, minlength=len(blocks))
    lengths = HEAD + 4 * 8 * widths + (1 + ID_BYTES) * outliers
    starts = np.cumsum(lengths) - lengths
    out = np.zeros(int(lengths.sum()), np.uint8)
    _scatter(out, starts, low.view(np.uint8).reshape(-1, 4))
    out[starts + 4] = widths
    _scatter(out, starts + 5, outliers.astype("<u2").view(np.uint8).reshape(-1, 2))
    for width in np.unique(widths[widths > 0]).tolist():
        of = np.flatnonzero(widths == width)
        packed = pack(above[of] & np.uint32((1 << width) - 1), width)
        _scatter(out, starts[of] + HEAD, np.ascontiguousarray(packed).view(np.uint8).reshape(len(of), -1))
    nth = np.arange(len(where)) - (np.cumsum(outliers) - outliers)[where]
    lists = (starts + HEAD + 32 * widths)[where]
    out[lists + nth] = places
    _scatter(out, lists + outliers[where] + ID_BYTES * nth,
             over[where, places].astype("<u4").view(np.uint8).reshape(-1, 4))
    return out.tobytes(), lengths


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """All ids of the blocks that begin at ``starts`` in ``data``."""
    raw = np.frombuffer(data, np.uint8)

    def gather(at: np.ndarray, size: int, kind: str) -> np.ndarray:
        return np.ascontiguousarray(raw[at[:, None] + np.arange(size)]).view(kind)

    low, widths = gather(starts, 4, "<u4"), raw[starts + 4].astype(np.int64)
    outliers = gather(starts + 5, 2, "<u2")[:, 0].astype(np.int64)
    values = np.zeros((len(starts), BLOCK), "<u8")
    for width in np.unique(widths[widths > 0]).tolist():
        of = np.flatnonzero(widths == width)
        values[of] = unpack(gather(starts[of] + HEAD, 32 * width, "<u8"), width)
    where = np.repeat(np.arange(len(starts)), outliers)
    nth = np.arange(len(where)) - (np.cumsum(outliers) - outliers)[where]
    lists = (starts + HEAD + 32 * widths)[where]
    if len(where):
        upper = gather(lists + outliers[where] + ID_BYTES * nth, 4, "<u4")[:, 0].astype("<u8")
        values[where, raw[lists + nth]] |= upper << widths[where].astype("<u8")
    return (values + low).astype("<u4").reshape(-1)


def write_file(sink, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write (doc_id, ids as bytes) pairs to an open file; returns the numbers of documents and ids."""
    sink.write(MAGIC)
    doc_ids, counts, lengths = [], [], [np.zeros(0, np.int64)]
    waiting, size, step = [], 0, TOGETHER * BLOCK * ID_BYTES

    def flush(data: bytes) -> None:
        packed, found = encode_blocks(np.frombuffer(data, "<u4"))
        sink.write(packed)
        lengths.append(found)

    for doc_id, ids in documents:
        doc_ids.append(NO_ID if doc_id is None else doc_id)
        counts.append(len(ids) // ID_BYTES)
        waiting.append(ids)
        size += len(ids)
        if size >= step:
            data = b"".join(waiting)
            for at in range(0, size - step + 1, step):
                flush(data[at:at + step])
            waiting = [data[size - size % step:]]
            size %= step
    if size:
        data = b"".join(waiting)
        flush(data + data[-ID_BYTES:] * (-(size // ID_BYTES) % BLOCK))  # the last id fills the last block
    all_lengths = np.concatenate(lengths)
    starts = len(MAGIC) + np.cumsum(all_lengths) - all_lengths
    for column in (starts, np.array(doc_ids, np.int64), np.cumsum(np.array(counts, np.int64))):
        sink.write(column.astype("<i8").tobytes())
    sink.write(np.array([len(starts), len(doc_ids)], "<i8").tobytes() + MAGIC)
    return len(doc_ids), sum(counts)


class TokenFile:
    """Random access to the documents and ids of an open file."""

    def __init__(self, source):
        self._source = source
        size = source.seek(0, 2)
        foot = self._read(size - FOOT, FOOT)
        if foot[16:] != MAGIC:
            raise ValueError("not a token file, or cut off")
        blocks, docs = np.frombuffer(foot[:16], "<i8").tolist()
        self._blocks_end = size - FOOT - 8 * (blocks + 2 * docs)
        index = np.frombuffer(self._read(self._blocks_end, 8 * (blocks + 2 * docs)), "<i8")
        self.starts, self.doc_ids, self.doc_ends = np.split(index, [blocks, blocks + docs])

    def _read(self, at: int, size: int) -> bytes:
        self._source.seek(at)
        return self._source.read(size)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``, reading only their blocks."""
        if start >= end:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK, (end - 1) // BLOCK + 1
        at = int(self.starts[first])
        until = int(self.starts[last]) if last < len(self.starts) else self._blocks_end
        found = decode_blocks(self._read(at, until - at), self.starts[first:last] - at)
        return found[start - first * BLOCK:end - first * BLOCK]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(doc_id, start in the file, ids) of every document in turn."""
        held, held_from, start = np.zeros(0, "<u4"), 0, 0
        total = int(self.doc_ends[-1]) if len(self.doc_ends) else 0
        for doc_id, end in zip(self.doc_ids.tolist(), self.doc_ends.tolist()):
            if end > held_from + len(held):
                held, held_from = self.ids(start, min(total, max(end, start + TOGETHER * BLOCK))), start
            yield None if doc_id == NO_ID else doc_id, start, held[start - held_from:end - held_from]
            start = end


def write_tokens(documents: DataFrame, vocabulary: str, end_id: int = 1) -> DataFrame:
    """Encode whole texts and write them in ascending doc_id order, a file for each task.

    Returns the table of files: part (their order), path, documents, tokens.  A
    null or empty text is its end id alone; a null doc_id comes first; repeated
    rows are written as often as they occur.  Only files in the returned table
    count: a task that ran twice leaves one that nothing refers to.
    """
    folder = new_file_dir(documents.sparkSession, "token_files")
    end = int(end_id).to_bytes(ID_BYTES, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, base = open_store(folder)
        path = f"{base}/{new_file_name('.tokens')}"

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                texts = (t.as_py() for t in batch["text"])
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(vocabulary).encode_texts(texts, special=True)):
                    yield doc_id, ids + end

        with store.open_output_stream(path) as sink:
            docs, tokens = write_file(sink, encoded())
        row = {"part": TaskContext.get().partitionId(), "path": path.rpartition("/")[2], "documents": docs, "tokens": tokens}
        yield pa.RecordBatch.from_pylist([row])

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(write, "part long, path string, documents long, tokens long")
    return stored(files.withColumn("path", F.concat(F.lit(folder + "/"), "path")), "token_file_table")


def read_tokens(files: DataFrame) -> DataFrame:
    """One row per document from the files: doc_id, start, n_tokens and ids_crc32.

    start counts the ids of all documents before it, in all files.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch["path"].to_pylist(), batch["first"].to_pylist()):
                store, name = open_store(path)
                with store.open_input_file(name) as source:
                    rows = []
                    for doc_id, start, ids in TokenFile(source).documents():
                        rows.append((doc_id, first + start, len(ids), zlib.crc32(ids.tobytes())))
                        if len(rows) == 10_000:
                            yield _rows(rows)
                            rows = []
                    yield _rows(rows)

    return placed.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 4
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])
