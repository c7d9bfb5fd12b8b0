"""Token alignment against whole texts encoded at once and every link counted."""

import hashlib
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoplens.llm import alignment
from shoplens.llm.encoding import vocabulary

BYTE_LEVEL, PIECES = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
R = random.Random(3)
PARTS = ["the ", "Wort, ", "\n", "  ", "it's ", "é", "ﬁ", "12 ", "　", "\xa0", "\x1c", "\t", "<|endoftext|>", "<s>", "<0x41>",
         "unbelievable ", "x", "日本語", " ", "🙂", "\x00", "\r\n", " "]
# Made-up texts; one holds the mark that stands for a space.
TEXTS = ["".join(R.choices(PARTS, k=R.randrange(300))) for _ in range(80)]
TEXTS += [None, "", " ", "   ", "a▁b", "a ", " a", "\n", "long" * 20_000, "a word " * 20_000, " " * 3000]
TEXTS += TEXTS[:4]


def all_links():
    first, second = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    letters = {v: k for k, v in alignment.characters_of_bytes().items()}
    a_bytes = {i: bytes({c: b for b, c in letters.items()}[c] for c in t) for t, i in first.get_vocab().items() if "<|" not in t}
    found = []
    for text in TEXTS:
        whole = " " + (text or "")
        a = first.encode(whole, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if text and b"".join(b_bytes) != whole.encode():
            a = b = b_bytes = []
        ends = [{}, {}]
        for side, parts in enumerate(([a_bytes[i] for i in a], b_bytes)):
            at = 0
            for i, part in enumerate(parts):
                at += len(part)
                ends[side][at] = i
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = ends[0][end], ends[1][end]
            groups.append(",".join(map(str, a[i:to[0] + 1])) + "|" + ",".join(map(str, b[j:to[1] + 1])))
            links.append((a[to[0]], b[to[1]]))
            i, j = to[0] + 1, to[1] + 1
        found.append((len(a), len(b), groups, links))
    return found


def test_alignment_equals_that_of_whole_texts(spark, monkeypatch):
    found = all_links()
    counts = Counter(link for *_, links in found for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = [(i if i != 7 else None, t, 5, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int, row string").repartition(3)
    got = {r.doc_id: r for r in alignment.alignment(docs, BYTE_LEVEL, PIECES).collect()}
    assert len(got) == len(TEXTS)
    for i, (n_a, n_b, groups, links) in enumerate(found):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[link] == highest[link[1]] for link in links)
        expected = (n_a, n_b, len(groups), len(links), best, sum(counts[link] for link in links), digest)
        assert tuple(got[i if i != 7 else None])[1:] == expected, TEXTS[i] and TEXTS[i][:200]


def test_alignment_of_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment(none, BYTE_LEVEL, PIECES).count() == 0
