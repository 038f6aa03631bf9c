"""Byte-pair encoding by guess and check, and its inverse.

A word is first cut greedily into the longest tokens of the vocabulary. That
cut is the right encoding exactly when no pair of neighbouring tokens would
have been merged across their border, which is tested for all pairs of a batch
at once. Only words that fail the test are merged step by step.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from creditmart.llm.words import (
    CHUNKS,
    MEMORY_WORDS,
    Ragged,
    WordLists,
    int_lists,
    sums,
    with_columns,
)

# How byte-level vocabularies cut text before merging (a public pattern).
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEVER = np.int64(1 << 40)


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer file."""

    def __init__(self, specification: str):
        spec = json.loads(specification)
        alphabet = byte_alphabet()
        named = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*named.values(), *special.values()]) + 1
        self.special = special
        self.special_pattern = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len)[::-1])) + ")")
            if special else None)
        self.token_bytes = [b""] * size
        for token, number in named.items():
            if token not in special:
                self.token_bytes[number] = bytes(alphabet[c] for c in token)
        for token, number in special.items():
            self.token_bytes[number] = token.encode()
        self.ids = {self.token_bytes[n]: n for t, n in named.items() if t not in special}
        # Every beginning of a token, with the token's id where it is one itself.
        self.beginnings = {t[:i]: -1 for t in self.ids for i in range(1, len(t))} | self.ids
        self.born = np.full(size, -1, np.int64)  # rank of the merge that makes a token
        self.left = np.arange(size)
        self.right = np.arange(size)
        # Of each pair the rank of its merge and the token made, as rank * size + token.
        self.ranks: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            made, a, b = named[a + b], named[a], named[b]
            self.born[made], self.left[made], self.right[made] = rank, a, b
            self.ranks[a, b] = rank * size + made
        keys = np.array([a * size + b for a, b in self.ranks] or [0], np.int64)
        values = np.array([r // size for r in self.ranks.values()] or [NEVER], np.int64)
        order = np.argsort(keys)
        self.single = [self.ids.get(bytes([b])) for b in range(256)]
        self.pair_keys, self.pair_ranks, self.size = keys[order], values[order], size

    def pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether token ``a`` followed by token ``b`` stays two tokens.

        Merging is replayed backwards: ``x`` and ``y`` are the parts that touch
        the border, and ``x_until``, ``y_until`` the ranks at which they were
        merged into larger parts. The border breaks if the pair (x, y) has a
        merge that comes earlier. Of equal ranks, the leftmost comes first.
        """
        good = np.ones(len(a), bool)
        row, x, y = np.arange(len(a)), a.copy(), b.copy()
        x_until = np.full(len(a), NEVER)
        y_until = np.full(len(a), NEVER)
        while len(row):
            rank = self.pair_rank(x, y)
            breaks = (rank < x_until) & (rank <= y_until) & (rank < NEVER)
            good[row[breaks]] = False
            born_x, born_y = self.born[x], self.born[y]
            undo_x = born_x > born_y
            x_until = np.where(undo_x, born_x, x_until)
            y_until = np.where(undo_x, y_until, born_y)
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
            going = ~breaks & (np.maximum(born_x, born_y) >= 0)
            row, x, y = row[going], x[going], y[going]
            x_until, y_until = x_until[going], y_until[going]
        return good

    def guess(self, word: bytes) -> list[int]:
        """Longest tokens from left to right."""
        out, at, end, known = [], 0, len(word), self.beginnings.get
        while at < end:
            stop = at + 1
            token, after = known(word[at:stop]), stop
            while stop < end:
                stop += 1
                longer = known(word[at:stop])
                if longer is None:
                    break
                if longer >= 0:
                    token, after = longer, stop
            out.append(token)
            at = after
        return out

    def merge(self, word: bytes) -> list[int]:
        """The exact encoding: lowest-ranked merge first, leftmost of equals."""
        parts = [self.single[byte] for byte in word]
        if len(parts) > 60:
            return self._merge_long(parts)
        ranks, none, size = self.ranks, int(NEVER), self.size
        merges = [ranks.get(p, none) for p in zip(parts, parts[1:], strict=False)]
        while merges:
            best = min(merges)
            if best == none:
                break
            at = merges.index(best)
            parts[at:at + 2] = [best % size]
            del merges[at]
            if at:
                merges[at - 1] = ranks.get((parts[at - 1], parts[at]), none)
            if at < len(merges):
                merges[at] = ranks.get((parts[at], parts[at + 1]), none)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """As above with a heap of pairs, so that time grows evenly with length."""
        following = [*range(1, len(parts)), -1]
        previous = list(range(-1, len(parts) - 1))
        ranks = self.ranks
        heap = [(ranks[p], i, *p) for i, p in enumerate(zip(parts, parts[1:], strict=False))
                if p in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = following[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j] = ranks[a, b] % self.size, -1
            following[i] = after = following[j]
            if after >= 0:
                previous[after] = i
            for first, second in ((previous[i], i), (i, after)):
                if first >= 0 and second >= 0 and (pair := (parts[first], parts[second])) in ranks:
                    heapq.heappush(heap, (ranks[pair], first, *pair))
        return [p for p in parts if p >= 0]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, joined, and how many each word has."""
        guesses = [self.guess(w) for w in words]
        lengths = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter(chain.from_iterable(guesses), np.int64, int(lengths.sum()))
        if len(flat) > 1:
            owner = np.repeat(np.arange(len(words)), lengths)
            inner = np.flatnonzero(owner[1:] == owner[:-1])
            pairs, where = np.unique(flat[inner] * self.size + flat[inner + 1],
                                     return_inverse=True)
            bad = ~self.compatible(pairs // self.size, pairs % self.size)[where]
            for word in np.unique(owner[inner[bad]]).tolist():
                guesses[word] = self.merge(words[word])
            lengths = np.fromiter(map(len, guesses), np.int64, len(guesses))
            flat = np.fromiter(chain.from_iterable(guesses), np.int64, int(lengths.sum()))
        return flat, lengths


class Encoder:
    """Encodes texts, each distinct chunk and word once while it is remembered."""

    def __init__(self, vocabulary: Vocabulary, memory: int = MEMORY_WORDS):
        self.vocabulary = vocabulary
        self.chunks = WordLists(self._encode_chunks, memory)
        self.words = WordLists(self._encode_words, memory)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, joined, and how many each text has."""
        split = [CHUNKS.findall(t) if t else [] for t in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        rows = self.chunks.rows(chain.from_iterable(split), int(counts.sum()))
        return self.chunks.lists.take(rows), sums(self.chunks.lists.lengths(rows), counts)

    def count(self, chunks: list[str]) -> np.ndarray:
        """How many tokens each chunk has."""
        rows = self.chunks.rows(chunks, len(chunks))
        return self.chunks.lists.lengths(rows)

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        special, pattern = self.vocabulary.special, self.vocabulary.special_pattern
        parts = []
        for chunk in chunks:
            pieces = pattern.split(chunk) if pattern and "<" in chunk else [chunk]
            parts.append([w for p in pieces
                          for w in ([p] if p in special else PRE_TOKENS.findall(p))])
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        rows = self.words.rows(chain.from_iterable(parts), int(counts.sum()))
        return self.words.lists.take(rows), sums(self.words.lists.lengths(rows), counts)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        special = self.vocabulary.special
        flat, lengths = self.vocabulary.encode_words(
            [b"" if w in special else w.encode() for w in words])
        for at in [i for i, w in enumerate(words) if w in special]:
            flat = np.insert(flat, int(lengths[:at].sum()), special[words[at]])
            lengths[at] = 1
        return flat, lengths


@lru_cache(maxsize=1)
def vocabulary(specification: str) -> Vocabulary:
    """One for all tasks of a Python worker."""
    return Vocabulary(specification)


@lru_cache(maxsize=1)
def encoder(specification: str) -> Encoder:
    """One for all tasks of a Python worker, whose texts share their frequent words."""
    return Encoder(vocabulary(specification))


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with column ``ids``: the token ids of each whole text, without
    special tokens added. A NULL or empty text gives an empty list. Strings of
    the vocabulary's special tokens are encoded as those tokens.

    ``tokenizer_file`` is a byte-level BPE file in the JSON format of the
    tokenizers library; only the caller's machine reads it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        specification = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        encode_texts = encoder(specification.value).encode
        return lambda texts: [int_lists(*encode_texts(texts.to_pylist()))]

    return with_columns(docs, text, "ids array<int>", start)


def decode(encoded: DataFrame, tokenizer_file: str, ids: str = "ids",
           text: str = "text") -> DataFrame:
    """``encoded`` with the text that its token ids stand for in column
    ``text``. Bytes that are not UTF-8 become U+FFFD; a NULL list gives NULL."""
    with open(tokenizer_file, encoding="utf-8") as file:
        specification = encoded.sparkSession.sparkContext.broadcast(file.read())

    def start():
        tokens = vocabulary(specification.value).token_bytes
        table = Ragged(np.uint8)
        table.extend(np.frombuffer(b"".join(tokens), np.uint8),
                     np.fromiter(map(len, tokens), np.int64, len(tokens)))

        def step(column):
            flat = column.flatten().to_numpy(zero_copy_only=False)
            counts = np.array([n or 0 for n in pc.list_value_length(column).to_pylist()],
                              np.int64)
            data = table.take(flat).tobytes()
            ends = np.cumsum(sums(table.lengths(flat), counts)).tolist()
            texts = [data[a:b].decode("utf-8", "replace")
                     for a, b in zip([0, *ends], ends, strict=False)]
            absent = column.is_null().to_numpy(zero_copy_only=False)
            return [pa.array(texts, pa.string(), mask=absent)]

        return step

    return with_columns(encoded, ids, f"{text} string", start)
