"""Token counts that follow edits without encoding whole texts again.

A document's text is cut at word ends into leaves of a few hundred characters.
A segment tree keeps the characters and tokens of every leaf, and above them
their sums.  An edit touches one or a few neighbouring leaves: their new text is
encoded, together with what stands right beside the edit, and only the sums above
them change.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.encoding import ID_BYTES, PIECE, PieceEncoder, encoder

LEAF_CHARS = 512

Edit = tuple[int, int, str]
"""Replace the characters from a start up to an end by another text."""

CONTACTS = re.compile(
    r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+|\+?\d[\d ().-]{7,}\d|\b\d{1,3}(?:\.\d{1,3}){3}\b")
# The same without addresses; all branches start with one set of characters, which the search skips to.
NUMBERS = re.compile(
    r"[+\d](?:(?<=\+)\d[\d ().-]{7,}\d|(?<=\d)[\d ().-]{7,}\d|(?<=\b\d)\d{0,2}(?:\.\d{1,3}){3}\b)")


def mask_contacts(text: str) -> list[Edit]:
    """Edits that replace e-mail addresses, telephone and card numbers and IP addresses."""
    return [(m.start(), m.end(), "[removed]") for m in (CONTACTS if "@" in text else NUMBERS).finditer(text)]


def leaves(text: str, tokens: PieceEncoder) -> np.ndarray:
    """Rows (characters, tokens) of the leaves of a text."""
    pieces = PIECE.findall(text)
    counts = [len(ids) // ID_BYTES for ids in tokens.encode_pieces(pieces)]
    rows, chars, found = [], 0, 0
    for piece, n in zip(pieces, counts):
        chars, found = chars + len(piece), found + n
        if chars >= LEAF_CHARS:
            rows.append((chars, found))
            chars = found = 0
    return np.array([*rows, (chars, found)], np.int64)


class TokenTree:
    """Sums of characters and tokens over the leaves; node i has the children 2i and 2i + 1."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, rows: np.ndarray) -> TokenTree:
        size = 1 << max(0, len(rows) - 1).bit_length()
        nodes = np.zeros((2 * size, 2), np.int64)
        nodes[size:size + len(rows)] = rows
        while size > 1:
            nodes[size // 2:size] = nodes[size:2 * size:2] + nodes[size + 1:2 * size:2]
            size //= 2
        return cls(nodes)

    @property
    def tokens(self) -> int:
        return int(self.nodes[1, 1])

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where that leaf starts; the last one for a position beyond."""
        node, start = 1, 0
        while 2 * node < len(self.nodes):
            node *= 2
            left = int(self.nodes[node, 0])
            if position >= start + left and self.nodes[node + 1, 0]:
                start += left
                node += 1
        return node - len(self.nodes) // 2, start

    def replace(self, first: int, last: int, rows: np.ndarray) -> TokenTree:
        """Put new leaves in place of some; the tree is laid out anew only if they need more room."""
        size = len(self.nodes) // 2
        if len(rows) > last - first + 1:
            kept = np.concatenate([self.nodes[size:size + first], rows, self.nodes[size + last + 1:]])
            return TokenTree.over(kept[:max(len(rows) + first, *np.flatnonzero(kept[:, 0]) + 1)])
        low, high = size + first, size + last
        self.nodes[low:high + 1] = 0
        self.nodes[low:low + len(rows)] = rows
        while low > 1:
            low, high = low // 2, high // 2
            self.nodes[low:high + 1] = self.nodes[2 * low:2 * high + 2:2] + self.nodes[2 * low + 1:2 * high + 2:2]
        return self


def apply_edits(text: str, tree: TokenTree, edits: list[Edit], tokens: PieceEncoder) -> tuple[str, TokenTree, int]:
    """The edited text, its tree, and how many characters were encoded for it.

    ``edits`` don't overlap and are in ascending order; positions are those of
    ``text``.  The character on either side of an edit belongs to what is
    encoded, so the leaves around it still start and end at word ends.
    """
    regions: list[list] = []
    for start, end, new in edits:
        first, at = tree.leaf_at(max(0, start - 1))
        last, last_at = tree.leaf_at(end)
        until = last_at + int(tree.nodes[len(tree.nodes) // 2 + last, 0])
        if regions and first <= regions[-1][1]:
            regions[-1][1], regions[-1][3] = max(last, regions[-1][1]), max(until, regions[-1][3])
            regions[-1][4].append((start, end, new))
        else:
            regions.append([first, last, at, until, [(start, end, new)]])
    parts, encoded, done = [], 0, len(text)
    for first, last, at, until, inside in reversed(regions):  # the places of earlier leaves stay valid
        pieces, position = [], at
        for start, end, new in inside:
            pieces += [text[position:start], new]
            position = end
        region = "".join([*pieces, text[position:until]])
        tree = tree.replace(first, last, leaves(region, tokens))
        parts += [text[until:done], region]
        encoded, done = encoded + len(region), at
    return "".join([text[:done], *reversed(parts)]), tree, encoded


def token_trees(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Rows (doc_id, n_tokens, tree): the segment tree of each whole text, to keep beside the documents.

    tree lists the characters and tokens of all nodes in turn.  A null or empty
    text has no tokens; repeated rows stay repeated.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [TokenTree.over(leaves(t.as_py() or "", encoder(vocabulary))) for t in batch["text"]]
            yield pa.record_batch(
                [batch["doc_id"], pa.array([t.tokens for t in trees], pa.int64()),
                 pa.array([t.nodes.reshape(-1) for t in trees], pa.list_(pa.int64()))], ["doc_id", "n_tokens", "tree"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(build, f"doc_id {id_type}, n_tokens long, tree array<long>")


def counts_after_edits(documents: DataFrame, vocabulary: str,
                       editor: Callable[[str], list[Edit]] = mask_contacts) -> DataFrame:
    """Token counts of all documents before and after the edits that ``editor`` makes to each text.

    Rows (doc_id, n_tokens, n_edits, edited_tokens, encoded_chars).  If
    ``documents`` has a ``tree`` column, as ``token_trees`` makes it, that is
    used and only what the edits touch is encoded; otherwise the tree is built
    first.  Null and empty texts have no tokens and no edits; repeated rows stay
    repeated, and other columns are not looked at.
    """
    stored_trees = "tree" in documents.columns
    names = ["doc_id", "n_tokens", "n_edits", "edited_tokens", "encoded_chars"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(vocabulary)
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                text = batch["text"][i].as_py() or ""
                nodes = batch["tree"][i].values if stored_trees else None
                tree = TokenTree.over(leaves(text, tokens)) if nodes is None else TokenTree(
                    nodes.to_numpy().reshape(-1, 2).copy())
                before, edits = tree.tokens, editor(text)
                _, tree, encoded = apply_edits(text, tree, edits, tokens)
                rows.append((before, len(edits), tree.tokens, encoded))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)], names)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{n} long" for n in names[1:])
    return documents.select("doc_id", F.col("text"), *["tree"] * stored_trees).mapInArrow(count, schema)
