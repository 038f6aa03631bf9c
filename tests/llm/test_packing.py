"""Packed sequences and aligned tokens, against the libraries and brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from creditmart.llm import alignment, packing
from creditmart.llm.bpe import byte_alphabet
from creditmart.llm.library_words import LibraryEncoder
from creditmart.llm.queries import tokenizer_file
from tests.llm.test_tokens import some_texts

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
# Made-up words with marks, capitals, contractions and separators.
MORE = ["Hello, World. it's (fine), a.-b x!? Don't ÉTÉ Été, ΟΔΟΣ. İstanbul", "a\x1cb, c\x1dd.", "word",
        " word. word.. word ,", "<|startoftext|>a, b<|endoftext|>", "été, a ́b"]


@pytest.mark.parametrize("name", FILES)
def test_word_by_word_equals_whole_texts(name):
    with open(tokenizer_file(name), encoding="utf-8") as file:
        encoder = LibraryEncoder(file.read())
    library, texts = Tokenizer.from_file(tokenizer_file(name)), MORE + some_texts(1200)
    for at in range(0, len(texts), 100):
        flat, lengths = encoder.encode(texts[at:at + 100])
        ends = np.cumsum(lengths)
        for text, a, b in zip(texts[at:at + 100], ends - lengths, ends, strict=True):
            assert flat[a:b].tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_packed_pieces_give_the_documents_back(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["the", "of", "Zebra", "tin,", "x"], k=rng.choice([0, 1, 5, 40, 300])))
             for _ in range(120)] + ["same text"] * 30 + [None, None, ""]
    rows = [(i if i % 50 else None, t, "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    name = tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack(docs, name, size=64, end_id=2).collect()
    library, places, found = Tokenizer.from_file(name), defaultdict(list), defaultdict(dict)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        places[p.sequence_id].append((p.offset, p.length))
        if p.doc_id is not None:
            found[p.doc_id][p.start] = ids
    for i, text, _ in rows:
        if i is not None:
            joined = [n for _, ids in sorted(found[i].items()) for n in ids]
            assert joined == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    assert packing.pack(docs.limit(0), name).count() == 0


def test_neighbours_fill_the_window():
    """Two kinds of documents; each sequence should hold one of them."""
    rng = np.random.default_rng(1)
    lengths = np.full(40, 16)
    flat = np.concatenate([rng.integers(100 * (i % 2), 100 * (i % 2) + 30, 16) for i in range(40)])
    kinds = defaultdict(set)
    for document, _, _, sequence, _ in packing.fill(packing.Index(flat, lengths), lengths, 64):
        kinds[sequence].add(document % 2)
    assert len(kinds) == 10 and all(len(k) == 1 for k in kinds.values())


def brute_force(text: str | None, a_side: Tokenizer, b_side: SentencePieceProcessor):
    """Groups of one text, token by token; None if the pieces don't spell it."""
    alphabet = byte_alphabet()
    names = {n: bytes(alphabet[c] for c in t) for t, n in a_side.get_vocab().items() if t[0] != "<" or len(t) < 9}
    whole = " " + (text or "")
    a = [(i, names[i]) for i in a_side.encode(whole, add_special_tokens=False).ids]
    b = [(i, bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i)
          else b_side.id_to_piece(i).replace("▁", " ").encode()) for i in b_side.encode(text or "")]
    if not text or b"".join(x for _, x in b) != whole.encode():
        return None
    groups, left, right = [], [], []
    while a or b:
        if sum(len(x) for _, x in left) <= sum(len(x) for _, x in right):
            left.append(a.pop(0))
        else:
            right.append(b.pop(0))
        if sum(len(x) for _, x in left) == sum(len(x) for _, x in right):
            groups.append(([i for i, _ in left], [i for i, _ in right]))
            left, right = [], []
    return groups


def test_alignment_equals_brute_force(spark):
    texts = ["", None, "▁ a", "naïve  漢字 😀 <s> <0x41>\t<|endoftext|> the end", *some_texts(150)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)],
                                 "doc_id int, text string, best string")
    names = tokenizer_file(), tokenizer_file("piece_bpe_32k.model")
    a_side, b_side = Tokenizer.from_file(names[0]), SentencePieceProcessor(model_file=names[1])
    a_side.encode_special_tokens = True
    expected = {i: brute_force(t, a_side, b_side) for i, t in enumerate(texts)}
    links = {i: Counter((a, b) for left, right in groups or [] for a in left for b in right)
             for i, groups in expected.items()}
    counts = Counter(pair for found in links.values() for pair in found)
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)
    aligned = alignment.align(docs, *names).withColumn("text", F.lit("other"))
    rows = alignment.rate_links(aligned).collect()
    assert len(rows) == len(texts)
    assert sum(groups is None for groups in expected.values()) < 20
    for row in rows:
        groups, own = expected[row.doc_id] or [], links[row.doc_id]
        assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (row.n_a, row.n_b, row.n_groups) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert row.n_links == sum(own.values())
        assert row.n_best == sum(n for pair, n in own.items() if counts[pair] == most[pair[0]])
        assert row.count_sum == sum(n * counts[pair] for pair, n in own.items())
    assert alignment.rate_links(alignment.align(docs.limit(0), *names)).count() == 0
