"""Length and tokens of the shop's texts after each of their edits.

A text under edit is kept in blocks of a few thousand characters with their token
counts, so an edit costs the blocks that it touches, however long the text is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# One ASCII punctuation mark or symbol, or a run of anything else but white space.
TOKEN = re.compile(r"[!-/:-@\[-`{-~]|[^ \t\n\r!-/:-@\[-`{-~]+")
IN_WORD = re.compile(r"[^ \t\n\r!-/:-@\[-`{-~]")
BLOCK = 2048


class EditedText:
    """A text that starts empty, with its number of characters and tokens."""

    def __init__(self) -> None:
        self._blocks: list[tuple[str, int]] = []  # no block is empty
        self.chars = 0
        self.tokens = 0

    def edit(self, position: int, removed: int, inserted: str) -> None:
        """Take out ``removed`` characters from ``position`` on and put ``inserted`` there; both stay inside the text."""
        start = min(max(position, 0), self.chars)
        end = min(start + max(removed, 0), self.chars)
        blocks = self._blocks
        first = at = 0
        while first < len(blocks) - 1 and at + len(blocks[first][0]) < start:
            at += len(blocks[first][0])
            first += 1
        last, until = first, at
        while last < len(blocks) and (until < end or last == first):
            until += len(blocks[last][0])
            last += 1
        old = "".join(text for text, _ in blocks[first:last])
        new = old[:start - at] + inserted + old[end - at:]
        while len(new) < BLOCK // 2 and last < len(blocks):  # many small edits leave no crumbs
            new += blocks[last][0]
            last += 1
        size = -(-len(new) // max(1, len(new) // BLOCK))
        parts = [new[i:i + size] for i in range(0, len(new), size)] if new else []
        # The blocks on either side may share a token with what changes.
        low = max(first - 1, 0)
        self.tokens -= self._tokens(low, last + 1)
        blocks[first:last] = [(part, len(TOKEN.findall(part))) for part in parts]
        self.tokens += self._tokens(low, first + len(parts) + 1)
        self.chars += len(inserted) - (end - start)

    def _tokens(self, low: int, high: int) -> int:
        """Tokens of neighbouring blocks, those that go on from one to the next counted once."""
        blocks = self._blocks[low:high]
        shared = sum(bool(IN_WORD.match(a[-1]) and IN_WORD.match(b[0])) for (a, _), (b, _) in zip(blocks, blocks[1:]))
        return sum(tokens for _, tokens in blocks) - shared


def document_edits(edits: DataFrame) -> DataFrame:
    """Rows (edit_id, doc_id, chars, tokens): every edit once, with the whole text's figures after it.

    A text's edits build on one another, so they pass through one task in order;
    this holds one text at a time and no list of edits.  Repeated edits stand side
    by side in that order and are passed over.
    """
    columns = ["edit_id", "doc_id", "chars", "tokens"]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        document = edit = None
        text = EditedText()
        for batch in batches:
            rows = []
            for doc_id, edit_id, position, removed, inserted in zip(*(batch[c].to_pylist() for c in (
                    "doc_id", "edit_id", "position", "removed", "inserted"))):
                if doc_id != document:
                    document, text = doc_id, EditedText()
                elif edit_id == edit:
                    continue
                edit = edit_id
                text.edit(position or 0, removed or 0, inserted or "")
                rows.append((edit_id, doc_id, text.chars, text.tokens))
            yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 4)], columns)

    ordered = edits.select("doc_id", "edited_at", "edit_id", "position", "removed", "inserted").repartition(
        "doc_id").sortWithinPartitions("doc_id", "edited_at", "edit_id")
    return ordered.mapInArrow(follow, ", ".join(f"{c} bigint" for c in columns))
