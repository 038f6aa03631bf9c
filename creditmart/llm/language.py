"""Language identification by the pieces of words.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, found
by a forward pass over its bytes, so no single tokenisation has to be right.
"""

from __future__ import annotations

import base64
import re
from copy import copy
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.words import MEMORY_WORDS, WordNumbers, with_columns
from creditmart.sources.files import materialize

WORDS = re.compile(r"[^\W\d_]+")
LONGEST_PIECE = 12
LONGEST_WORD = 32  # bytes; longer words are scored in parts of this length
AT_ONCE = 10_000  # words worked on together; bounds a task's memory
UNKNOWN = "und"


def read_pieces(rank_file: str) -> list[bytes]:
    """Pieces of a byte-level vocabulary file of base64 pieces with their ranks."""
    with open(rank_file, "rb") as file:
        pieces = [base64.b64decode(line.split()[0]) for line in file if line.strip()]
    singles = [bytes([b]) for b in range(256)]
    return list(dict.fromkeys(singles + [p for p in pieces if len(p) <= LONGEST_PIECE]))


class Lattice:
    """All ways to cut words into pieces, as edges between byte positions."""

    def __init__(self, words: list[bytes], pieces: dict[bytes, int]):
        tables, edges, counts, known = [], [], [], pieces.get
        for number, word in enumerate(words, 1):
            size = len(word)
            found = [(at, end, piece) for at in range(size)
                     for end in range(at + 1, min(size, at + LONGEST_PIECE) + 1)
                     if (piece := known(word[at:end])) is not None]
            edges += found
            counts.append(len(found))
            if number % AT_ONCE == 0 or number == len(words):
                tables.append(np.array(edges, np.int32).reshape(-1, 3))
                edges = []
        table = np.concatenate([np.zeros((0, 3), np.int32), *tables])
        self.start, self.end, self.piece = table.T
        self.word = np.repeat(np.arange(len(words)), counts)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))

    def _pass(self, probability: np.ndarray, come: np.ndarray, go: np.ndarray,
              first: np.ndarray, positions: range) -> np.ndarray:
        """Sum over paths from ``first``, along edges from ``come`` to ``go``."""
        width = int(self.sizes.max(initial=0)) + 1
        total = np.zeros((len(self.sizes) * width, probability.shape[1]))
        total[np.arange(len(self.sizes)) * width + first] = 1
        order = np.argsort(go, kind="stable")
        limits = np.searchsorted(go[order], np.arange(width + 1))
        for position in positions:
            rows = order[limits[position]:limits[position + 1]]
            if len(rows):
                to = self.word[rows]  # ascending, as edges lie in the order of words
                steps = total[to * width + come[rows]] * probability[self.piece[rows]]
                heads = np.flatnonzero(np.diff(to, prepend=-1))
                total[to[heads] * width + position] += np.add.reduceat(steps, heads)
        return total.reshape(len(self.sizes), width, -1)

    def forward(self, probability: np.ndarray) -> np.ndarray:
        width = int(self.sizes.max(initial=0)) + 1
        return self._pass(probability, self.start, self.end, np.zeros_like(self.sizes),
                          range(1, width))

    def word_probabilities(self, probability: np.ndarray) -> np.ndarray:
        """Of each word under each column of ``probability``."""
        return self.forward(probability)[np.arange(len(self.sizes)), self.sizes]

    def expected_pieces(self, probability: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations of the weighted words."""
        width = int(self.sizes.max(initial=0)) + 1
        ahead = self.forward(probability)
        behind = self._pass(probability, self.end, self.start, self.sizes,
                            range(width - 2, -1, -1))
        whole = ahead[np.arange(len(self.sizes)), self.sizes, 0]
        share = (ahead[self.word, self.start, 0] * probability[self.piece, 0]
                 * behind[self.word, self.end, 0] / whole[self.word])
        return np.bincount(self.piece, share * weights[self.word], len(probability))


def split_words(text: str) -> list[str]:
    return WORDS.findall(text.lower())


def _parts(word: str) -> list[bytes]:
    """Bytes of a word after a space, cut to a length that is safe to score."""
    if not any(map(str.isalpha, word)):
        return []
    data = b" " + word.encode()
    return [data[i:i + LONGEST_WORD] for i in range(0, len(data), LONGEST_WORD)]


def learn_pieces(words: dict[str, int], pieces: list[bytes], passes: int = 3) -> np.ndarray:
    """Piece probabilities of one language from its word counts, by expectation
    maximisation over all segmentations."""
    parts: dict[bytes, int] = {}
    for word, count in words.items():
        for part in _parts(word):
            parts[part] = parts.get(part, 0) + count
    probability = np.full((len(pieces), 1), 1 / len(pieces))
    lattice = Lattice(list(parts), {p: i for i, p in enumerate(pieces)})
    weights = np.fromiter(parts.values(), float, len(parts))
    for _ in range(passes):
        used = lattice.expected_pieces(probability, weights) + 0.05
        probability = (used / used.sum())[:, None]
    return probability[:, 0]


class Model:
    """The probability of every piece (rows) in every language (columns)."""

    def __init__(self, languages: list[str], pieces: list[bytes], probability: np.ndarray):
        self.languages, self.probability = languages, probability
        self.pieces = {p: i for i, p in enumerate(pieces)}
        self.forget()

    def forget(self) -> None:
        self.words = WordNumbers()
        self.scores = np.zeros((0, len(self.languages)))
        self.sizes = np.zeros(0)

    def _learn(self) -> None:
        new = [_parts(w) for w in self.words.since(len(self.scores))]
        parts = list(chain.from_iterable(new))
        logs = np.concatenate([np.zeros((0, len(self.languages)))] + [
            np.log(Lattice(parts[i:i + AT_ONCE], self.pieces).word_probabilities(self.probability))
            for i in range(0, len(parts), AT_ONCE)])
        owner = np.repeat(np.arange(len(new)), [len(p) for p in new])
        scores = np.stack([np.bincount(owner, column, len(new)) for column in logs.T], axis=1)
        self.scores = np.concatenate([self.scores, scores])
        self.sizes = np.concatenate([self.sizes, np.bincount(owner, [len(p) for p in parts], len(new))])

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The likeliest language of each text, its share among all, and the log
        probability of a byte of the text's words in it."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        if len(self.words) > MEMORY_WORDS:
            self.forget()
        split = [split_words(t) if t else [] for t in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        rows = self.words.of(chain.from_iterable(split), int(counts.sum()))
        if len(self.words) > len(self.scores):
            self._learn()
        owner = np.repeat(np.arange(len(split)), counts)
        total = np.stack([np.bincount(owner, column[rows], len(split))
                          for column in self.scores.T], axis=1)
        share = np.exp(total - total.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        # Words with letters have a probability below 1 in every language.
        empty = (total == 0).all(axis=1)
        best = share.argmax(axis=1)
        names = [UNKNOWN if none else self.languages[i]
                 for i, none in zip(best.tolist(), empty.tolist(), strict=True)]
        size = np.bincount(owner, self.sizes[rows], len(split))
        return names, np.where(empty, 0.0, share.max(axis=1)), total.max(axis=1) / np.maximum(size, 1)


def train(labelled: DataFrame, vocabulary_file: str, texts_per_language: int = 300,
          text: str = "text", language: str = "lang") -> Model:
    """Learn from up to ``texts_per_language`` whole texts of each language,
    picked by a hash of the text. Rows with a NULL text or language are skipped;
    without others the model has no languages, and every text is ``und``.
    """
    pieces = read_pieces(vocabulary_file)
    shipped = labelled.sparkSession.sparkContext.broadcast(pieces)
    picked = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = (labelled.select(F.col(text).alias("text"), F.col(language).alias("lang"))
              .where("text IS NOT NULL AND lang IS NOT NULL")
              .withColumn("place", F.row_number().over(picked))
              .where(F.col("place") <= texts_per_language))

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        counts: dict[str, int] = {}
        for row in rows["text"]:
            for word in split_words(row):
                counts[word] = counts.get(word, 0) + 1
        probability = learn_pieces(counts, shipped.value) if counts else []
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "probability": [probability]})

    # One row of fixed length for each language.
    found = sorted(row for row in sample.groupBy("lang").applyInPandas(
        learn, "lang string, probability array<double>").collect() if row.probability)
    return Model([r.lang for r in found], pieces, np.array(
        [r.probability for r in found]).reshape(-1, len(pieces)).T)


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, the share of that language's
    probability among all, and ``fit``, the log probability of a byte in it. A text
    that is NULL or has no letter is ``und``, 0, 0."""
    model.forget()
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        own = copy(shipped.value)
        own.forget()  # the words that it remembers are its own and go when the task ends

        def step(texts):
            names, *numbers = own.identify(texts.to_pylist())
            return [pa.array(names, pa.string()), *map(pa.array, numbers)]
        return step

    return with_columns(docs, text, "lang_pred string, score double, fit double", start)


def least_fits(held: DataFrame, model: Model, text: str = "text",
               language: str = "lang") -> dict[str, float]:
    """The lowest ``fit`` of a text that is still in its language, for each language.

    Calibrated on all labelled texts of ``held``, which ``model`` did not learn from: as
    far below the language's median as the worst of them in any language, and a tenth
    more. Those at twice the median or beyond count as wrongly labelled. Medians are
    those of fits cut to three decimals, of which there are few however many texts.
    """
    texts = (held.select(F.col(text).alias("text"), F.col(language).alias("lang"))
             .where("text IS NOT NULL AND lang IS NOT NULL"))
    fits = materialize(identify(texts, model).where("lang = lang_pred AND fit < 0").select(
        "lang", "fit"), "fits")
    medians = fits.groupBy("lang").agg(F.median(F.floor(F.col("fit") * 1000) / 1000).alias("median"))
    medians = {row["lang"]: row["median"] for row in medians.collect()}
    if not medians:
        return {}
    ratio = F.col("fit") / F.element_at(F.create_map(*[
        F.lit(value) for pair in medians.items() for value in pair]), F.col("lang"))
    worst = fits.select(ratio.alias("ratio")).where("ratio < 2").agg(F.max("ratio")).first()[0]
    return {name: median * 1.1 * worst for name, median in medians.items()}
