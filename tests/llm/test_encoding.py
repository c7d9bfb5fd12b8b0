"""Encoding piece by piece gives the ids of whole texts, also once old pieces have been forgotten."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoplens.llm.encoding import PieceEncoder, cut_before_spaces, vocabulary
from shoplens.llm.token_counts import CONTACTS, NUMBERS


@pytest.mark.parametrize("special", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_the_whole_text(name, special):
    whole = Tokenizer.from_file(vocabulary(name))
    whole.encode_special_tokens = not special
    chance = random.Random(5)
    words = ["Don't", "STOP.", "über", "É", "x1,", "\x1c", "12", "<|endoftext|>",
             "a<|endoftext|><|endoftext|>b", "<|startoftext|>", "<|ENDOFTEXT|>", "​", "ΑΣ", *map(str, range(200))]
    texts = ["", " ", "\n\t", *("".join(
        chance.choice(words) + chance.choice([" ", "\n", "  ", "\x85", "　"]) for _ in range(30)) for _ in range(60))]
    pieces = PieceEncoder(vocabulary(name), remembered=50)
    for text, ids in zip(texts, pieces.encode_texts(texts, together=500, special=special), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_begin_with_ascii_white_space_after_another_character():
    texts = ["", "  one two\n", " x", "caf\u00e9 \u2019 y\u00a0 z\u3000 \u3000w", ""]
    pieces, firsts = cut_before_spaces(pa.array(texts, pa.large_string()))
    assert pieces.to_pylist() == ["  one", " two", "\n", " x", "caf\u00e9", " \u2019", " y\u00a0 z\u3000 \u3000w"]
    assert firsts.tolist() == [0, 0, 3, 4, 7, 7]


def test_a_repeated_piece_is_looked_up_once_for_many_texts(monkeypatch):
    pieces, asked = PieceEncoder(vocabulary("byte_bpe_50k.json")), []
    look_up = pieces.encode_pieces
    monkeypatch.setattr(pieces, "encode_pieces", lambda found: asked.extend(found) or look_up(found))
    assert len(set(pieces.encode_texts([" again and again"] * 100))) == 1
    assert sorted(asked) == [" again", " and"]


def test_a_dotted_capital_i_is_encoded_with_the_points_behind_it():
    text = "\u0130!! \u0130."
    whole = Tokenizer.from_file(vocabulary("word_bpe_49k.json")).encode(text, add_special_tokens=False).ids
    (ids,) = PieceEncoder(vocabulary("word_bpe_49k.json")).encode_texts([text])
    assert np.frombuffer(ids, "<u4").tolist() == whole


def test_numbers_are_found_alike_with_and_without_the_search_for_addresses():
    chance = random.Random(3)
    for _ in range(20_000):  # made-up runs of digits and signs
        text = "".join(chance.choice("1234+.. -(a٣") for _ in range(chance.randrange(30)))
        assert [m.span() for m in CONTACTS.finditer(text)] == [m.span() for m in NUMBERS.finditer(text)]
