"""Quality rules on repetition, from a suffix array over the words of each text.

Neighbouring suffixes in sorted order share the longest beginnings, so the longest
common prefix with either neighbour is the longest passage that starts at a word
and occurs elsewhere in the text.  These passages are the text's maximal repeats;
the union of their places says how much of it is repeated.  How much is too much
follows from the documents themselves: a text is dropped if it repeats several times
more than nearly all others do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.frames import attach_row
from shoplens.llm.storage import stored

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\r\v\f"
NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]


def longest_repeats(texts: list[list[bytes]]) -> np.ndarray:
    """For each word of all texts in turn, how many words from it on occur elsewhere in the same text.

    Suffixes are ranked by their first 1, 2, 4, ... words; only those that still
    tie are ranked again.  The ranks of each step then give common prefixes by
    halving.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    total = int(sizes.sum())
    if not total:
        return np.zeros(0, np.int64)
    known: dict[bytes, int] = {}
    word = np.fromiter((known.setdefault(w, len(known)) for t in texts for w in t), np.int64, total)
    text = np.repeat(np.arange(len(texts)), sizes)
    rank = _ranks(text * len(known) + word)
    ends = np.cumsum(sizes)[text]
    levels, step = [rank], 1
    tied = np.flatnonzero(np.bincount(rank)[rank] > 1)
    while len(tied):
        after = tied + step
        # Past the text's end nothing follows, which sorts first.
        follows = np.where(after < ends[tied], rank[np.minimum(after, total - 1)] + 1, 0)
        order = np.lexsort((follows, rank[tied]))
        groups, next_words = rank[tied][order], follows[order]
        first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        place = np.arange(len(order)) - np.repeat(first, np.diff(np.r_[first, len(order)]))
        new = np.r_[True, (groups[1:] != groups[:-1]) | (next_words[1:] != next_words[:-1])]
        rank = rank.copy()
        rank[tied[order]] = groups + np.maximum.accumulate(np.where(new, np.arange(len(order)), 0)) - (
            np.arange(len(order)) - place)
        levels.append(rank)
        step *= 2
        tied = tied[np.bincount(rank, minlength=total)[rank[tied]] > 1]
    suffixes = np.argsort(rank, kind="stable")
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(len(a), np.int64)
    for power in range(len(levels) - 1, -1, -1):
        inside = (a < total) & (b < total)
        same = inside.copy()
        same[inside] = levels[power][a[inside]] == levels[power][b[inside]]
        a[same] += 1 << power
        b[same] += 1 << power
        common[same] += 1 << power
    longest = np.zeros(total, np.int64)
    longest[suffixes[:-1]] = common
    longest[suffixes[1:]] = np.maximum(longest[suffixes[1:]], common)
    return longest


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The number of smaller keys for each key."""
    ordered = np.sort(keys)
    return np.searchsorted(ordered, keys)


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """How many of the words up to each place lie in repeats of at least ``least`` words."""
    starts = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + longest[starts], -1)
    return np.r_[0, np.cumsum(np.cumsum(change)[:-1] > 0)]


def measure(texts: list[bytes], window: int = 5, passage: int = 3) -> list[tuple[int, ...]]:
    """The columns of ``NAMES`` for each text."""
    words = [t.split() for t in texts]
    longest = longest_repeats(words)
    in_windows, in_passages = covered(longest, window), covered(longest, passage)
    found, at = [], 0
    for text, own in zip(texts, words):
        end = at + len(own)
        lines = [line for line in text.split(b"\n") if not line.isspace() and line] if b"\n" in text else []
        found.append((
            len(own), len(text.translate(None, WHITE).decode("utf-8", "replace")),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            int(in_windows[end] - in_windows[at]), int(in_passages[end] - in_passages[at]), int(longest[at:end].max(initial=0))))
        at = end
    return found


def repetition(documents: DataFrame, window: int = 5, min_words: int = 10, most_repeated: float = 0.2, passage: int = 3,
               least_share: float = 0.3, least_length: int = 30, times_usual: float = 3.0) -> DataFrame:
    """Rows (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_covered_words, longest_repeat,
    base_failed, kept).

    n_repeat_words counts the words inside passages of at least ``window`` words
    that occur twice or more in the text, n_covered_words those inside repeats of at
    least ``passage`` words.  A text fails the base rules with fewer than
    ``min_words`` words or with over ``most_repeated`` of its words repeated.

    It is kept if it passes them, and neither its covered share of words nor its
    longest repeat exceeds a limit.  The limits are ``times_usual`` times what 99 of
    100 texts that pass the base rules stay below, but not under ``least_share`` and
    ``least_length``.  Null, empty and blank texts have no words and fail.  Repeated
    rows stay repeated, other columns are not looked at, and an empty table gives no rows.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, waiting, size = [], [], 0
            for text in batch["text"]:
                waiting.append(text.as_py() or b"")
                size += len(waiting[-1])
                if size > 1_000_000:
                    rows += measure(waiting, window, passage)
                    waiting, size = [], 0
            rows += measure(waiting, window, passage)
            columns = zip(*rows) if rows else [()] * len(NAMES)
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *NAMES])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    measured = documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan, f"doc_id {id_type}, " + ", ".join(f"{n} long" for n in NAMES))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * most_repeated)
    measured = stored(measured.withColumn("base_failed", failed), "repetition")
    share = F.col("n_covered_words") / F.greatest("n_words", F.lit(1))
    usual = measured.where("NOT base_failed").agg(
        F.percentile_approx(share, 0.99, 10_000).alias("usual_share"),
        F.percentile_approx("longest_repeat", 0.99, 10_000).alias("usual_length"))
    within = (share <= F.greatest(F.col("usual_share") * times_usual, F.lit(least_share))) & (
        F.col("longest_repeat") <= F.greatest(F.col("usual_length") * times_usual, F.lit(least_length)))
    return attach_row(measured, usual).withColumn("kept", ~F.col("base_failed") & within).select(*measured.columns, "kept")
