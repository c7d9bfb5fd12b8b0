"""Whole texts to token ids, encoding every distinct piece of text once.

A piece is a run of white space with the word after it.  The public byte-pair
vocabularies never merge across the end of a word that white space follows, so
the ids of a text are the ids of its pieces, one after another.  Prose repeats
its words, and looking a piece up is far cheaper than encoding it again.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The characters of Unicode's White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
# The same characters in UTF-8: a mark for each byte of ASCII, and the others as numbers by their length.
ASCII_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
WIDE_SPACE = {size: [int.from_bytes(c) for i in range(128, 0x3001)
                     if len(c := chr(i).encode("utf-8", "replace")) == size and re.match(f"[{WHITE_SPACE}]", chr(i))]
              for size in (2, 3)}
# A letter or digit is never merged with the ASCII punctuation behind it, but the dot that a small \u0130 ends in is.
WORD_AND_POINTS = re.compile(r"(.*[^\W_\u0130])([!-/:-@\[-`{-~]+)", re.DOTALL)

ID_BYTES = 4
SEPARATOR = "<|endoftext|>"


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cut_before_spaces(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All pieces of the texts in turn, and the number of pieces before each text and before the end.

    A piece begins where a text does, or with ASCII white space after another character.
    """
    _, offsets, data = texts.buffers()
    text_starts, raw = np.frombuffer(offsets, np.int64)[:len(texts) + 1], np.frombuffer(data, np.uint8)
    space = ASCII_SPACE[raw]
    begins = np.zeros(len(raw) + 1, bool)
    begins[1:-1] = space[1:] > space[:-1]
    wide = np.flatnonzero(begins[:-1])
    wide = wide[raw[wide - 1] > 127]
    last = sum(raw[wide - i].astype(np.int64) << 8 * (i - 1) for i in (1, 2, 3))
    begins[wide[np.isin(last, WIDE_SPACE[3]) | np.isin(last & 0xFFFF, WIDE_SPACE[2])]] = False
    begins[text_starts] = True
    starts = np.flatnonzero(begins)
    pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data)
    return pieces, np.searchsorted(starts, text_starts)


class PieceEncoder:
    """Ids as bytes (little-endian, four per id), with a bounded memory of pieces.

    Special tokens' names inside a text count as ordinary text, unless ``encode_texts`` is told otherwise.
    """

    def __init__(self, path: str, remembered: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._separator = self._tokenizer.token_to_id(SEPARATOR)
        self._special = {
            token.content: int(i).to_bytes(ID_BYTES, "little")
            for i, token in self._tokenizer.get_added_tokens_decoder().items() if token.special}
        self._remembered = remembered
        self._ids: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        capital, small = (self._tokenizer.encode(c, add_special_tokens=False).ids for c in "Aa")
        self._folds_case = capital == small

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        self.learn(set(pieces))
        return list(map(self._ids.__getitem__, pieces))

    def encode_texts(self, texts: Iterable[str | None], together: int = 4_000_000, special: bool = False) -> Iterator[bytes]:
        """Ids of each text in turn; about ``together`` characters are taken up at a time.

        With ``special``, the names of special tokens are those tokens, as in a plain call of the tokenizer.
        """
        waiting: list[str] = []
        size = 0
        for text in texts:
            if special and text and any(map(text.__contains__, self._special)):
                yield from self._joined(waiting)
                waiting, size = [], 0
                yield self._with_special(text)
                continue
            waiting.append(text or "")
            size += len(text or "")
            if size >= together:
                yield from self._joined(waiting)
                waiting, size = [], 0
        yield from self._joined(waiting)

    def _with_special(self, text: str) -> bytes:
        """Ids of a text that names special tokens; what stands between them is encoded by itself."""
        parts = re.split(f"({'|'.join(map(re.escape, self._special))})", text)
        between = self.encode_texts(parts[::2])
        return b"".join(self._special[part] if i % 2 else next(between) for i, part in enumerate(parts))

    def _joined(self, texts: list[str]) -> Iterator[bytes]:
        column = pa.array(texts, pa.large_string())
        pieces, firsts = cut_before_spaces(pc.ascii_lower(column) if self._folds_case else column)
        coded = pieces.dictionary_encode()
        ids = pa.array(self.encode_pieces(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(coded.indices)
        _, offsets, data = ids.buffers()
        bounds = np.frombuffer(offsets, np.int64)[firsts].tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield data[start:end].to_pybytes()

    def learn(self, pieces: set[str]) -> None:
        """Make sure that the ids of all these pieces are in memory."""
        if len(self._ids) > self._remembered:
            self._older, self._ids = self._ids, {}  # what is still in use comes back from there
        new = pieces.difference(self._ids)
        known = {piece for piece in new if piece in self._older}  # set.intersection would go through the whole memory
        self._ids.update(zip(known, map(self._older.__getitem__, known)))
        new -= known
        parts = {piece: of for piece in new if (of := self._parts(piece)) != (piece,)}
        self._encode_new(list(new.difference(parts).union(*parts.values()).difference(self._ids)))
        for piece, of in parts.items():
            self._ids[piece] = b"".join(map(self._ids.__getitem__, of))

    def _parts(self, piece: str) -> tuple[str, ...]:
        """What a piece is put together from, so that its word is encoded once with any punctuation and case."""
        if self._folds_case and piece.isascii():
            piece = piece.lower()
        match = None if piece[-1].isalnum() else WORD_AND_POINTS.fullmatch(piece)
        return match.groups() if match else (piece,)

    def _encode_new(self, pieces: list[str], together: int = 32) -> None:
        """Encode pieces many at a time, with a special token between them."""
        plain = [p for p in pieces if "<|" not in p]
        groups = [plain[i:i + together] for i in range(0, len(plain), together)]
        self._tokenizer.encode_special_tokens = False
        found = self._tokenizer.encode_batch_fast([SEPARATOR.join(g) + SEPARATOR for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, found):
            ids = np.array(encoding.ids, "<u4")
            ends = np.flatnonzero(ids == self._separator) * ID_BYTES
            data, start = ids.tobytes(), 0
            for piece, end in zip(group, ends.tolist()):
                self._ids[piece] = data[start:end]
                start = end + ID_BYTES
        self._tokenizer.encode_special_tokens = True
        for piece in set(pieces).difference(plain):
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
            self._ids[piece] = np.array(ids, "<u4").tobytes()


@functools.cache
def encoder(path: str) -> PieceEncoder:
    """The encoder of this process; a reused Python worker keeps what it has learnt."""
    return PieceEncoder(path)
