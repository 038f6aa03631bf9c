"""Token ids from the tokenizers library, with each distinct word encoded once.

Most of what the library does for a text is finding its words. Here that is done
once for each distinct run of characters between white space; plain words among them
go to the tokenizer's merges directly, many joined into one call.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np

from creditmart.llm.bpe import byte_alphabet
from creditmart.llm.words import CHUNKS, MEMORY_WORDS, Ragged, WordNumbers, sums

SPACE_MARK = "Ġ"  # stands for a space in byte-level vocabularies
JOINED = 2000  # words in one call
MARKS = ".,;:!?"  # at the end of a word, they are encoded apart from it
# Python's split() takes these for white space, tokenizers don't.
SEPARATORS = re.compile("[\x1c-\x1f]")


class Library:
    """A byte-level BPE tokenizer file: as it is, and its merges alone.

    Vocabularies whose tokens mark the end of a word don't encode white space; in the
    others, a word begins with a space.
    """

    def __init__(self, specification: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores
        from tokenizers import Tokenizer

        spec = json.loads(specification)
        self.whole = Tokenizer.from_str(json.dumps(spec | {"truncation": None, "padding": None}))
        self.merges = Tokenizer.from_str(json.dumps(spec | {
            "truncation": None, "padding": None, "normalizer": None, "post_processor": None,
            "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}))
        vocabulary = spec["model"]["vocab"]
        self.ending = spec["model"].get("end_of_word_suffix") or ""
        self.lower = "Lowercase" in json.dumps(spec["normalizer"])
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens at the edge of a word
        for token, number in vocabulary.items():
            self.edge[number] = token.endswith(self.ending) if self.ending else token[0] == SPACE_MARK
        self.letters = {byte: character for character, byte in byte_alphabet().items()}

    def split(self, text: str) -> list[str]:
        """Runs of characters that are encoded each by itself."""
        if not self.ending or SEPARATORS.search(text):
            return CHUNKS.findall(text)
        return (text.lower() if self.lower and text.isascii() else text).split()

    def is_word(self, chunk: str) -> bool:
        """Whether a run consists of letters that no normaliser changes, but for A to Z."""
        letters = chunk if self.ending else chunk[1:] if chunk[:1] == " " else ""
        return letters.isalpha() and (letters.isascii() or (
            (not self.lower or letters == letters.lower()) and is_normalized("NFC", letters)))

    def parts(self, chunk: str) -> tuple[str, ...]:
        """A word and the marks behind it, or anything else as it is."""
        word = chunk.rstrip(MARKS)
        return (word, chunk[len(word):]) if len(word) < len(chunk) and self.is_word(word) else (chunk,)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words, joined, and how many each has."""
        texts = [w.encode().decode("latin-1").translate(self.letters)
                 for w in (map(str.lower, words) if self.lower else words)]
        found = self.merges.encode_batch_fast([" ".join(texts[i:i + JOINED]) for i in range(
            0, len(texts), JOINED)], add_special_tokens=False)
        flat = np.concatenate([np.zeros(0, np.int32), *[np.array(e.ids, np.int32) for e in found]])
        edges = np.flatnonzero(self.edge[flat])
        return flat, np.diff(edges, prepend=-1) if self.ending else np.diff(edges, append=len(flat))

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any texts, as the library does it."""
        found = [e.ids for e in self.whole.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum())), lengths


@lru_cache(maxsize=1)
def library(specification: str) -> Library:
    """One for all tasks of a Python worker."""
    return Library(specification)


class LibraryEncoder:
    """Encodes texts, and remembers words as long as its task lasts."""

    def __init__(self, specification: str):
        self.library = library(specification)
        self.forget()

    def forget(self) -> None:
        self.chunks, self.chunk_ids = WordNumbers(), Ragged()
        self.parts, self.part_ids = WordNumbers(), Ragged()

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, joined, and how many each text has."""
        if len(self.chunks) > MEMORY_WORDS:
            self.forget()
        split = [self.library.split(t) if t else [] for t in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        rows = self.chunks.of(chain.from_iterable(split), int(counts.sum()))
        self._learn(self.chunks.since(len(self.chunk_ids)))
        return self.chunk_ids.take(rows), sums(self.chunk_ids.lengths(rows), counts)

    def _learn(self, chunks: list[str]) -> None:
        split = list(map(self.library.parts, chunks))
        counts = np.fromiter(map(len, split), np.int64, len(split))
        rows = self.parts.of(chain.from_iterable(split), int(counts.sum()))
        new = self.parts.since(len(self.part_ids))
        plain = np.fromiter(map(self.library.is_word, new), bool, len(new))
        found = Ragged()
        found.extend(*self.library.encode_words([p for p, is_word in zip(new, plain, strict=True) if is_word]))
        found.extend(*self.library.encode_texts([p for p, is_word in zip(new, plain, strict=True)
                                                 if not is_word]))
        place = np.empty(len(new), np.int64)
        place[np.flatnonzero(plain)] = np.arange(plain.sum())
        place[np.flatnonzero(~plain)] = np.arange(plain.sum(), len(new))
        self.part_ids.extend(found.take(place), found.lengths(place))
        self.chunk_ids.extend(self.part_ids.take(rows), sums(self.part_ids.lengths(rows), counts))
