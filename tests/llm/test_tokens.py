"""Token ids: encoding, files and counts, against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from creditmart.llm import bpe, edit_counts, simple8b, token_files
from creditmart.llm.queries import tokenizer_file
from creditmart.llm.words import CHUNKS, portions

# Made-up texts: odd white space, scripts, repeats and the special token's string.
ODD = ["", " ", "  \n\t x", "a  b  c\x1c\x1d d", "<|endoftext|> a<|endoftext|>",
       "漢字 ключ naïve 😀😀", "a" * 3000, "it's we'll THE The the", "0123 45.6\r\n\r\n7"]


def some_texts(count: int) -> list[str]:
    rng = random.Random(3)
    parts = [*"abcdeTHE .,'!\n09éß漢 \x85", " the", " tion", "  ", "ing"]
    return ODD + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(count)]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def encoder() -> bpe.Encoder:
    with open(tokenizer_file(), encoding="utf-8") as file:
        return bpe.Encoder(bpe.Vocabulary(file.read()), memory=500)


def test_encoding_equals_the_library(library, encoder):
    texts = some_texts(1500)
    for at in range(0, len(texts), 100):
        some = texts[at:at + 100]
        flat, lengths = encoder.encode(some)
        ends = np.cumsum(lengths)
        for text, begin, end in zip(some, ends - lengths, ends, strict=True):
            assert flat[begin:end].tolist() == library.encode(text, add_special_tokens=False).ids


def test_counts_stay_right_when_words_are_forgotten(library, encoder):
    texts = some_texts(1500)
    for at in range(0, len(texts), 100):
        chunks = [c for text in texts[at:at + 100] for c in CHUNKS.findall(text)]
        want = [len(e.ids) for e in library.encode_batch(chunks, add_special_tokens=False)]
        assert encoder.count(chunks).tolist() == want


def test_edits_of_many_documents_are_encoded_together(encoder):
    calls = []

    class Counted:
        def count(self, chunks):
            calls.append(len(chunks))
            return encoder.count(chunks)

    texts = ["some plain words " * 90] * 50
    sizes, tokens, runs = (a.tolist() for a in edit_counts.leaves(texts, encoder))
    documents = [edit_counts.Document(t, sizes[i * n:i * n + n], tokens[i * n:i * n + n])
                 for i, (t, n) in enumerate(zip(texts, runs, strict=True))]
    edits = [[{"start": i, "end": i + 3, "new": "x y"}] * (1 + i % 2) for i in range(50)]
    edit_counts.edit_all(documents, edits, Counted())
    assert len(calls) == 2
    whole = encoder.encode([d.text for d in documents])[1]
    assert [d.tokens.total for d in documents] == whole.tolist()


def test_pairs_are_compatible_exactly_if_merging_keeps_them(encoder):
    vocabulary, rng = encoder.vocabulary, random.Random(5)
    pairs = [(rng.randrange(5000), rng.randrange(5000)) for _ in range(3000)]
    got = vocabulary.compatible(*np.array(pairs).T)
    for (a, b), good in zip(pairs, got.tolist(), strict=True):
        joined = vocabulary.token_bytes[a] + vocabulary.token_bytes[b]
        assert (vocabulary.merge(joined) == [a, b]) == good


def test_encode_and_decode_keep_rows_and_other_columns(spark):
    rows = [(i, t, "mine") for i, t in enumerate(some_texts(50))] + [(None, None, "mine")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    back = bpe.decode(bpe.encode(docs, tokenizer_file()), tokenizer_file(), text="decoded")
    assert all(r.decoded == (r.text or "") for r in back.collect())
    assert back.count() == len(rows)
    assert bpe.encode(docs.limit(0), tokenizer_file()).isEmpty()


@pytest.mark.parametrize("values", [
    [], [0] * 1000, [2**63, 5, 2**59, 2**59 - 1, 2**64 - 1], list(range(9000)), [1, 70000] * 3000])
def test_packed_numbers_come_back(values):
    numbers = np.array(values, np.uint64)
    lengths = np.array([0, len(values) // 3, len(values) - len(values) // 3, 0])
    assert (simple8b.unpack(simple8b.pack(numbers, lengths), lengths) == numbers).all()


def test_token_file_keeps_order_and_ids(spark, library, tmp_path):
    texts = [*some_texts(200), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    token_files.write(docs, str(tmp_path / "tokens"), tokenizer_file(), end_id=2)
    start = 0
    for row in token_files.read(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect():
        want = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(want), want)
        start += len(want)


def test_edited_counts_equal_counting_again(spark, library):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(some_texts(30)[9:], k=rng.randint(0, 300))) for _ in range(40)]
    edits, changed = [], []
    for text in texts:
        own = []
        for _ in range(rng.randint(0, 4)):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.randint(0, 400))
            new = rng.choice(["", " ", "x", " a new sentence. "])
            own.append((start, end, new))
            text = text[:start] + new + text[end:]
        edits.append(own)
        changed.append(text)
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id int, text string")
    made = spark.createDataFrame(list(enumerate(edits)), "doc_id int, edits array<struct<"
                                 "start:int,end:int,new:string>>")
    counted = edit_counts.count(docs, tokenizer_file())
    for row in edit_counts.apply_edits(counted, made, tokenizer_file()).collect():
        text = changed[row.doc_id] if row.doc_id != 99 else None
        assert row.text == text
        assert row.n_tokens == len(library.encode(text or "", add_special_tokens=False).ids)


def test_arrow_gives_memory_back_after_the_last_batch():
    def resident():
        with open("/proc/self/statm", encoding="ascii") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    def batches():
        for _ in range(4):  # made-up rows, read as a task reads them
            pieces = [pa.array(["x" * 1000] * 1000) for _ in range(40)]
            yield pa.record_batch([pa.concat_arrays(pieces)], names=["text"])

    for part in portions(batches(), "text"):
        assert part.num_rows
    del part
    before = resident()
    pa.default_memory_pool().release_unused()
    assert before - resident() < 60


def test_tokenizer_folder_is_set():
    assert os.path.exists(tokenizer_file())
