"""Token counts that follow edits.

Of every document a segment tree is kept: its leaves are runs of chunks with
their characters and tokens, and every node above has the sums of two below. An
edit re-encodes only the leaves it touches and one on each side, as a token can
reach over the old border of a leaf, and updates the sums on the way to the root.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.bpe import Encoder, encoder
from creditmart.llm.words import CHUNKS, int_lists, portions, sums, with_columns

LEAF_CHUNKS = 64


def leaves(texts: list[str | None], encode: Encoder) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters and tokens of each run of LEAF_CHUNKS chunks of all texts, and how
    many runs each text has."""
    chunks, counts = [], np.zeros(len(texts), np.int64)
    for at, text in enumerate(texts):
        found = CHUNKS.findall(text) if text else []
        chunks += found
        counts[at] = len(found)
    runs = -(-counts // LEAF_CHUNKS)
    lengths = np.full(int(runs.sum()), LEAF_CHUNKS)
    filled = runs > 0
    lengths[np.cumsum(runs)[filled] - 1] -= (runs * LEAF_CHUNKS - counts)[filled]
    return (sums(np.fromiter(map(len, chunks), np.int64, len(chunks)), lengths),
            sums(encode.count(chunks), lengths), runs)


class Tree:
    """Sums over leaves, as levels from the leaves to the root."""

    def __init__(self, values: list[int]):
        self.levels = [values]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([sum(below[i:i + 2]) for i in range(0, len(below), 2)])

    @property
    def total(self) -> int:
        return self.levels[-1][0] if self.levels[-1] else 0

    def find(self, place: int) -> tuple[int, int]:
        """The leaf in which ``place`` lies, and the sum of all leaves before it."""
        at, before = 0, 0
        for level in reversed(self.levels[:-1]):
            at *= 2
            if at + 1 < len(level) and place - before >= level[at]:
                before += level[at]
                at += 1
        return at, before

    def replace(self, first: int, last: int, values: list[int]) -> None:
        """Put ``values`` in place of leaves ``first`` to ``last`` (exclusive)."""
        if len(values) != last - first:
            self.__init__(self.levels[0][:first] + values + self.levels[0][last:])
            return
        self.levels[0][first:last] = values
        for below, level in zip(self.levels, self.levels[1:], strict=False):
            first, last = first // 2, (last + 1) // 2
            for at in range(first, last):
                level[at] = sum(below[2 * at:2 * at + 2])


class Document:
    """A text with its trees, while it is edited."""

    def __init__(self, text: str, sizes: list[int], tokens: list[int]):
        self.text, self.sizes, self.tokens, self.encoded = text, Tree(sizes), Tree(tokens), 0

    def edit(self, start: int | None, end: int | None, new: str | None) -> tuple[int, int, str]:
        """Replace characters ``start`` to ``end`` of the text; returns the leaves that are
        out of date, first and last (exclusive), and the text that takes their place."""
        start = min(max(start or 0, 0), len(self.text))
        end = min(max(end or 0, start), len(self.text))
        changed = self.text[:start] + (new or "") + self.text[end:]
        first = stop = before = 0
        after = len(changed)
        if self.sizes.total:
            first, before = self.sizes.find(start)
            last, past = self.sizes.find(max(start, end - 1))
            if first:
                first -= 1
                before -= self.sizes.levels[0][first]
            stop = min(last + 2, len(self.sizes.levels[0]))
            after = past + sum(self.sizes.levels[0][last:stop]) + len(changed) - len(self.text)
        self.text = changed
        self.encoded += after - before
        return first, stop, changed[before:after]


def edit_all(documents: list[Document], edits: list[list], encode: Encoder) -> None:
    """Apply each document's edits in their order. What the first edits of all documents
    change is encoded at once, then what the second ones do, and so on."""
    turn = 0
    while going := [(d, e[turn]) for d, e in zip(documents, edits, strict=True) if turn < len(e)]:
        stale = [d.edit(e["start"], e["end"], e["new"]) for d, e in going]
        sizes, tokens, runs = leaves([text for _, _, text in stale], encode)
        sizes, tokens, ends = sizes.tolist(), tokens.tolist(), np.cumsum(runs).tolist()
        for (document, _), (first, stop, _), a, b in zip(going, stale, [0, *ends], ends, strict=False):
            document.sizes.replace(first, stop, sizes[a:b])
            document.tokens.replace(first, stop, tokens[a:b])
        turn += 1


def count(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``leaf_sizes`` and ``leaf_tokens``, the leaves of each text's
    tree, and ``n_tokens``. A NULL text counts as empty."""
    with open(tokenizer_file, encoding="utf-8") as file:
        specification = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        encode = encoder(specification.value)

        def step(texts):
            sizes, tokens, runs = leaves(texts.to_pylist(), encode)
            return [int_lists(sizes.astype(np.int32), runs), int_lists(tokens.astype(np.int32), runs)]

        return step

    counted = with_columns(docs, text, "leaf_sizes array<int>, leaf_tokens array<int>", start)
    return counted.withColumn("n_tokens", F.aggregate(
        "leaf_tokens", F.lit(0).cast("bigint"), lambda total, n: total + n))


def apply_edits(counted: DataFrame, edits: DataFrame, tokenizer_file: str, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Change the texts of ``counted`` and bring their counts up to date.

    ``edits`` has ``key`` and an array ``edits`` of (start, end, new): characters
    ``start`` to ``end`` (exclusive) of the text as it then is become ``new``;
    places beyond the text mean its end, and NULL means 0 or an empty text.
    Returns ``counted`` with new text, leaves and ``n_tokens``, and with
    ``n_encoded``, the characters that were encoded again (0 without edits). If
    edits repeat a key, each row of them gives a changed document.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        specification = counted.sparkSession.sparkContext.broadcast(file.read())
    columns = [c for c in counted.columns if c not in {"edits", "n_encoded"}]
    joined = counted.select(*columns).join(edits.select(key, "edits"), key, "left").select(
        *columns, "edits")
    fixed = [text, "leaf_sizes", "leaf_tokens", "n_tokens"]
    kept = [c for c in columns if c not in fixed]
    schema = joined.select(*kept, *fixed, F.lit(0).cast("bigint").alias("n_encoded")).schema

    def change(batches):
        encode = encoder(specification.value)
        for batch in portions(batches, text):
            documents = [Document(text or "", sizes, tokens) for text, sizes, tokens in zip(
                *(batch.column(c).to_pylist() for c in fixed[:3]), strict=True)]
            edits = [e or [] for e in batch.column("edits").to_pylist()]
            edit_all(documents, edits, encode)
            absent = batch.column(text).is_null().to_pylist()
            rows = [(None if none and not e else d.text, d.sizes.levels[0], d.tokens.levels[0],
                     d.tokens.total, d.encoded) for d, e, none in zip(documents, edits, absent, strict=True)]
            kinds = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.int64()]
            made = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made],
                                             names=schema.names)

    return joined.mapInArrow(change, schema).select(*columns, "n_encoded")
