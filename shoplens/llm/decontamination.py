"""Benchmark passages in documents, found by Wu-Manber search over words.

The patterns are windows of consecutive words of the benchmark's items.  A table
says how far the search may jump from the last two words it looks at: where no
window holds that pair, almost a whole window is skipped.  Where a window may end,
the pair's bucket of windows is compared with the words themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import open_store, shared_path

# Letters, digits and all bytes of characters beyond ASCII are kept, capitals as small letters.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class WindowSearch:
    """Wu-Manber tables for windows of one length."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length = length
        self.block = min(2, length)
        self.skip = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = {}
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                pair = window[end - self.block:end]
                self.shifts[pair] = min(length - end, self.shifts.get(pair, self.skip))
            self.buckets.setdefault(window[-self.block:], {})[window] = items

    def mark(self, words: list[bytes], hit: bytearray, items: set[str]) -> None:
        """Mark the words inside any window, and add the items whose windows occur."""
        length, block, shift, skip = self.length, self.block, self.shifts.get, self.skip
        end, last = length, len(words)
        while end <= last:
            pair = tuple(words[end - block:end])
            if jump := shift(pair, skip):
                end += jump
                continue
            if found := self.buckets[pair].get(tuple(words[end - length:end])):
                hit[end - length:end] = b"\1" * length
                items |= found
            end += 1


def searches(items: Iterator[tuple[str | None, bytes | None]], window: int, most: int) -> Iterator[list[WindowSearch]]:
    """Search tables for all items, in blocks of about ``most`` windows."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    count = 0
    for item_id, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            named = by_length.setdefault(length, {}).setdefault(tuple(words[start:start + length]), set())
            named.add(item_id or "")
            count += 1
            if count >= most:
                yield [WindowSearch(n, w) for n, w in by_length.items()]
                by_length, count = {}, 0
    yield [WindowSearch(n, w) for n, w in by_length.items()]


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, most: int = 500_000) -> DataFrame:
    """Rows (doc_id, n_words, n_hit, n_items, items_sha256, contaminated), one per document.

    A word is hit if it lies inside any occurrence of a window of ``window``
    consecutive words of an item; an item with fewer words is one window, one
    without words none.  Null and empty texts have no words.  Repeated rows stay
    repeated, an item without an id counts under an empty name, and other columns
    are not looked at.  The benchmark is written to the shared folder once;
    tasks read it in blocks of ``most`` windows, so its size is not limited.
    """
    path = shared_path(documents.sparkSession, "benchmark")
    benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).write.parquet(path)

    def blocks() -> Iterator[list[WindowSearch]]:
        from pyarrow import dataset

        store, name = open_store(path)
        source = dataset.dataset(name, filesystem=store, format="parquet")
        rows = (row for b in source.to_batches(batch_size=1000) for row in zip(b["item_id"].to_pylist(), b["text"].to_pylist()))
        return searches(rows, window, most)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = list(islice(blocks(), 2))
        for batch in batches:
            for part in _parts(batch):
                texts = [words_of(t.as_py()) for t in part["text"]]
                hits, items = [bytearray(len(w)) for w in texts], [set() for _ in texts]
                for tables in first if len(first) == 1 else blocks():
                    for words, hit, found in zip(texts, hits, items):
                        for table in tables:
                            table.mark(words, hit, found)
                counts = [h.count(1) for h in hits]
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "n_words": pa.array(map(len, texts), pa.int64()),
                    "n_hit": pa.array(counts, pa.int64()), "n_items": pa.array(map(len, items), pa.int64()),
                    "items_sha256": [hashlib.sha256(",".join(sorted(i)).encode()).hexdigest() for i in items],
                    "contaminated": [n > 0 for n in counts]})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        search, f"doc_id {id_type}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def _parts(batch: pa.RecordBatch, size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each."""
    start = total = 0
    for i, text in enumerate(batch["text"]):
        total += len(text.as_buffer() or b"") if text.is_valid else 0
        if total >= size or i == batch.num_rows - 1:
            yield batch.slice(start, i + 1 - start)
            start, total = i + 1, 0
