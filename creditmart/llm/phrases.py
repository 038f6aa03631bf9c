"""Phrases whose words belong together, from counts over all texts.

A phrase can only be frequent if all phrases within it are. Word by word longer, hashed
counts find what may be frequent; a filter of fixed size tells each pass over the texts
which shorter phrases were. The phrases that are left go into double-array tries, with
which numpy walks from all words of a batch at once, level by level, and counts them and
all their parts exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.tries import DoubleArray
from creditmart.llm.word_hashes import LOWER, POSITION_KEYS, keys, mix
from creditmart.llm.words import portions, spans
from creditmart.sources.files import materialize

LONGEST = 4
FILTER_BITS = 1 << 27  # 16 MB in every task
TRIE_NODES = 1 << 19  # in one trie; more phrases are counted with several
SPLITS = np.zeros(256, bool)  # bytes that end a piece of text
SPLITS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
INK = ~SPLITS
INK[[0x20, 0x09]] = False


class Positions:
    """The words of a batch of texts: where they lie, their hashes, and the phrases that
    begin at each of them."""

    def __init__(self, texts: pa.StringArray, groups: np.ndarray):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        self.data = LOWER[np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer else
                          np.zeros(0, np.uint8)]
        offsets = offsets - offsets[0]
        ink, fresh = INK[self.data], np.ones(len(self.data), bool)
        fresh[1:] = ~ink[:-1]
        fresh[offsets[:-1][offsets[:-1] < len(self.data)]] = True
        self.starts = np.flatnonzero(ink & fresh)
        solid = np.flatnonzero(ink)
        first = np.searchsorted(solid, self.starts)
        self.sizes = np.diff(np.append(first, len(solid)))
        place = spans(np.zeros_like(self.sizes), self.sizes)
        key = POSITION_KEYS[np.minimum(place, len(POSITION_KEYS) - 1)]
        far = place >= len(POSITION_KEYS)
        key[far] = keys(place[far])
        letters = (self.data[solid].astype(np.uint64) + np.uint64(1)) * key
        self.words = mix(np.add.reduceat(letters, first) + self.sizes.astype(np.uint64)) if len(
            first) else np.zeros(0, np.uint64)
        text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(self.starts, offsets)))
        self.piece = np.cumsum(SPLITS[self.data])[self.starts] + text
        self.groups = groups[text]

    def phrases(self, length: int) -> np.ndarray:
        """Hashes of the phrases of ``length`` words from each word on; the last words
        have none."""
        found = mix(self.groups + self.words)
        for more in range(1, length):
            found = mix(found[:-1] + self.words[more:])
        return found

    def whole(self, length: int) -> np.ndarray:
        """Whether they lie in one piece of text."""
        last = self.piece[length - 1:]
        return self.piece[:len(last)] == last


def scan(texts: DataFrame, fields: str, step: Callable[[Positions], list]) -> DataFrame:
    """One row for each item of the arrays that ``step`` makes of a batch."""
    names = [field.split()[0] for field in fields.split(", ")]

    def run(batches):
        for part in portions(batches, "text"):
            found = step(Positions(part.column("text"), part.column("group").to_numpy().view(np.uint64)))
            yield pa.RecordBatch.from_arrays([
                pa.array(x.view(np.int64)) if isinstance(x, np.ndarray) else x for x in found], names=names)

    return texts.select("group", "text").mapInArrow(run, fields)


def count_words(texts: DataFrame) -> DataFrame:
    """Every word of each group, its ``symbol`` (hash) and how often it occurs."""
    def step(at: Positions) -> list:
        ids, where, counts = np.unique(at.phrases(1), return_index=True, return_counts=True)
        sizes = at.sizes[where]
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        words = pa.StringArray.from_buffers(len(ids), pa.py_buffer(ends), pa.py_buffer(
            at.data[spans(at.starts[where], sizes)]))
        return [at.groups[where], ids, at.words[where], words, counts]

    return scan(texts, "group bigint, id bigint, symbol bigint, word string, n bigint", step).groupBy(
        "group", "id", "symbol", "word").agg(F.sum("n").alias("n"))


def passing(ids: DataFrame) -> np.ndarray:
    """A bit for each hash of ``ids``: with very many of them, others pass too."""
    slot = F.pmod("id", F.lit(FILTER_BITS))
    found = ids.groupBy(F.floor(slot / 64).alias("at")).agg(F.bit_or(
        F.expr(f"shiftleft(1L, CAST(pmod(id, {FILTER_BITS}) % 64 AS INT))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint8)


def has(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    slot = (ids % np.uint64(FILTER_BITS)).view(np.int64)
    return (bits[slot >> 3] >> (slot & 7) & 1).astype(bool)


def count_phrases(texts: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """Hashed counts of phrases of ``length`` words, both of whose ``shorter`` parts may
    be frequent."""
    shipped = texts.sparkSession.sparkContext.broadcast(passing(shorter))

    def step(at: Positions) -> list:
        good = has(shipped.value, at.phrases(length - 1))
        both = at.whole(length) & good[:-1] & good[1:]
        return list(np.unique(at.phrases(length)[both], return_counts=True))

    return scan(texts, "id bigint, n bigint", step).groupBy("id").agg(F.sum("n").alias("n"))


def spell(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """The ``frequent`` phrases of two words and more, each with the phrase before its
    last word (``front``) and the one after its first (``back``)."""
    shipped = texts.sparkSession.sparkContext.broadcast(passing(frequent))

    def step(at: Positions) -> list:
        found = []
        for length in range(2, LONGEST + 1):
            ids, parts = at.phrases(length), at.phrases(length - 1)
            good = np.flatnonzero(at.whole(length) & has(shipped.value, ids))
            some, where = np.unique(ids[good], return_index=True)
            found.append((some, parts[good[where]], parts[good[where] + 1], np.full(len(some), length)))
        return [np.concatenate(x) for x in zip(*found, strict=True)]

    return scan(texts, "id bigint, front bigint, back bigint, length bigint", step).distinct().join(
        frequent.select("id"), "id", "left_semi")


def count_exactly(texts: DataFrame, table: DataFrame) -> DataFrame:
    """How often each phrase of ``table`` occurs, counted with tries of bounded size. A
    trie holds all phrases with the same first word, below the group's node."""
    tries = max(-(-table.count() // TRIE_NODES), 1)
    context, counts = texts.sparkSession.sparkContext, []
    for number in range(tries):
        part = table.where(F.pmod(F.xxhash64("first"), F.lit(tries)) == number)
        top = part.select(F.lit(0).cast("bigint").alias("front"), F.col("group").alias("symbol"),
                          F.col("group").alias("id")).distinct()
        nodes = part.select("front", "symbol", "id").union(top).toArrow()
        shipped = context.broadcast(DoubleArray(*[c.to_numpy() for c in nodes.columns]))

        def run(batches, shipped=shipped):
            trie = shipped.value
            total = np.zeros(len(trie.ids), np.int64)
            for batch in portions(batches, "text"):
                at = Positions(batch.column("text"), batch.column("group").to_numpy().view(np.uint64))
                codes = trie.codes(at.words.view(np.int64))
                here, states = trie.step(np.zeros(len(codes), np.int64), trie.codes(at.groups.view(np.int64)))
                for level in range(LONGEST):
                    if level:
                        inside = np.flatnonzero(at.whole(level + 1)[np.minimum(here, len(codes) - level - 1)]
                                                & (here + level < len(codes)))
                        here, states = here[inside], states[inside]
                    alive, states = trie.step(states, codes[here + level])
                    here = here[alive]
                    if not len(here):
                        break
                    total += np.bincount(states, minlength=len(total))
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(trie.ids[found]), pa.array(total[found])],
                                             names=["id", "n"])

        counts.append(texts.select("group", "text").mapInArrow(run, "id bigint, n bigint"))
    return reduce(DataFrame.union, counts).groupBy("id").agg(F.sum("n").alias("n"))


def phrase_table(words: DataFrame, spelled: DataFrame) -> DataFrame:
    """Words and phrases with their text, the symbol of the last word, and the ids of
    their beginnings (``fronts``), ends (``backs``) and inner phrases, shortest first."""
    none = F.array().cast("array<bigint>")
    level = words.select("group", "id", F.col("id").alias("first"), F.col("group").alias("front"), "symbol",
                         F.col("word").alias("phrase"), F.col("word").alias("last"),
                         *[none.alias(c) for c in ("fronts", "backs", "inner")])
    levels = [materialize(level, "phrases")]
    for length in range(2, LONGEST + 1):
        a, b = levels[-1].alias("a"), levels[-1].alias("b")
        own = F.array("s.front", "s.back") if length > 2 else none
        level = (spelled.where(F.col("length") == length).alias("s")
                 .join(a, F.col("s.front") == F.col("a.id")).join(b, F.col("s.back") == F.col("b.id")).select(
            "a.group", "s.id", "a.first", "s.front", "b.symbol", F.concat_ws(" ", "a.phrase", "b.last")
            .alias("phrase"), "b.last", F.concat("a.fronts", F.array("s.front")).alias("fronts"),
            F.concat("b.backs", F.array("s.back")).alias("backs"),
            F.array_distinct(F.concat("a.inner", "b.inner", own)).alias("inner")))
        levels.append(materialize(level, "phrases"))
    return reduce(DataFrame.union, levels)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, overlap: int = 80,
                 text: str = "text", group: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of each ``group`` (NULL: ``und``).

    Texts (NULL: empty) are split at punctuation and line ends, then at spaces and tabs;
    A to Z count as small letters. ``a`` is how often a phrase occurs, at least ``least``
    times. Its ``score`` is 2,000,000 a / (l + r), rounded down, where ``l`` and ``r``
    count the two parts of the cut that gives the lowest score, the first of several.
    Phrases inside a longer one that occurs ``overlap`` percent as often or more are left
    out. ``rank`` orders by score, a and phrase; ``n`` counts the group's words.

    Words are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(group, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    texts = texts.withColumn("group", F.xxhash64("lang"))
    counted = materialize(count_words(texts), "words")
    words = counted.where(F.col("n") >= least)
    levels = [words.select("id", "n")]
    for length in range(2, LONGEST + 1):
        levels.append(materialize(count_phrases(texts, levels[-1], length).where(F.col("n") >= least), "frequent"))
    table = materialize(phrase_table(words, materialize(spell(texts, reduce(
        DataFrame.union, levels[1:])), "spelled")), "phrases")
    exact = materialize(count_exactly(texts, table), "counts")
    phrases = materialize(table.join(exact, "id").where(F.col("n") >= least).withColumnRenamed("n", "a"), "counted")
    totals = counted.groupBy("group").agg(F.sum("n").alias("n"))
    names = texts.select("group", "lang").distinct().join(totals, "group")
    return names.join(_scored(phrases, overlap), "group").withColumn(
        "rank", F.row_number().over(Window.partitionBy("group").orderBy(
            F.desc("score"), F.desc("a"), F.col("phrase")))).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def _scored(phrases: DataFrame, overlap: int) -> DataFrame:
    """Phrases of two words and more that no longer one stands for, with their score."""
    counts = phrases.select("id", F.col("a").alias("count"))
    longer = phrases.select(F.explode("inner").alias("id"), "a").groupBy("id").agg(F.max("a").alias("longer"))
    own = (phrases.where(F.size("fronts") > 0).join(longer, "id", "left")
           .where(F.col("longer").isNull() | (100 * F.col("longer") < overlap * F.col("a"))))
    cuts = own.select("id", "a", F.posexplode(F.arrays_zip("fronts", F.reverse("backs").alias("backs"))).alias(
        "cut", "parts")).select("id", "a", "cut", "parts.fronts", "parts.backs")
    both = (cuts.join(counts.toDF("fronts", "l"), "fronts").join(counts.toDF("backs", "r"), "backs")
            .withColumn("score", F.expr("(2000000BD * a) DIV (l + r)").cast("bigint")))
    lowest = both.groupBy("id").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    return own.join(lowest, "id").select("group", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
