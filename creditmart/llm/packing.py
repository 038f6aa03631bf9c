"""Training sequences packed with documents that belong together.

The corpus is dealt into shards of alike documents, and each shard gets an inverted
index with BM25 weights. A document begins a sequence; the documents that the index
finds nearest to it, among those not used yet, fill the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditmart.llm.library_words import LibraryEncoder
from creditmart.llm.words import portions, spans

SHARD_TOKENS = 1_000_000  # of one index; bounds a task's memory
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # usual parameters of BM25


class Index:
    """BM25 over the documents of a shard, whose terms are token ids."""

    def __init__(self, flat: np.ndarray, lengths: np.ndarray):
        count = len(lengths)
        terms, term = np.unique(flat, return_inverse=True)
        entry, times = np.unique(term * count + np.repeat(np.arange(count), lengths), return_counts=True)
        self.document = entry % count
        term = entry // count
        holders = np.bincount(term, minlength=len(terms))
        self.first = np.cumsum(holders) - holders
        self.holders = holders
        rarity = np.log1p((count - holders + 0.5) / (holders + 0.5))
        size = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / lengths.mean()
        self.weight = rarity[term] * times * (SATURATION + 1) / (times + SATURATION * size[self.document])
        # The terms of each document, to ask for others like it.
        order = np.argsort(self.document, kind="stable")
        self.terms = term[order]
        self.bounds = np.searchsorted(self.document[order], np.arange(count + 1))

    def scores(self, document: int) -> np.ndarray:
        """How well each document of the shard answers to this one."""
        terms = self.terms[self.bounds[document]:self.bounds[document + 1]]
        at = spans(self.first[terms], self.holders[terms])
        return np.bincount(self.document[at], self.weight[at], len(self.bounds) - 1)


def fill(index: Index, lengths: np.ndarray, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Cut the documents of a shard into sequences of ``size`` tokens: (document,
    start, length, sequence, offset) of each piece.

    Neighbours that fit are taken whole, nearest first. What is still free then gets the
    beginning of the nearest one left, whose rest begins the next sequence. So only the
    end of a shard can't fill a sequence; it goes to shorter ones whose lengths are
    powers of two.
    """
    used = np.zeros(len(lengths), bool)
    waiting = iter(range(len(lengths)))
    sequence, offset, document, start = 0, 0, -1, 0
    left = int(lengths.sum())
    room = size
    while left:
        if left < size and not offset:
            room = 1 << (left.bit_length() - 1)
        if document < 0:
            document, start = next(d for d in waiting if not used[d]), 0
            used[document] = True
        seed = document
        length = min(int(lengths[document]) - start, room - offset)
        yield document, start, length, sequence, offset
        offset, left, start = offset + length, left - length, start + length
        if start == lengths[document]:
            document = -1
        if offset < room and left:
            near = np.where(used, -1.0, index.scores(seed))
            nearest = np.argsort(-near, kind="stable")[:len(lengths) - int(used.sum())]
            for other in nearest[lengths[nearest] <= room - offset].tolist():
                if lengths[other] <= room - offset:
                    used[other] = True
                    yield other, 0, int(lengths[other]), sequence, offset
                    offset, left = offset + int(lengths[other]), left - int(lengths[other])
                    if offset == room:
                        break
            if offset < room and left:
                document, start = next(d for d in nearest.tolist() if not used[d]), 0
                used[document] = True
                continue
        sequence, offset, room = sequence + 1, 0, size


def likeness(text: str) -> Column:
    """A number that alike texts often share: the smallest hash of their words."""
    return F.array_min(F.transform(F.split(F.lower(text), r"\s+"), lambda word: F.xxhash64(word)))


def pack(docs: DataFrame, tokenizer_file: str, size: int = 4096, end_id: int | None = None,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of all texts in sequences of ``size`` tokens, one row per piece of
    a document: ``key``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` in that sequence.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library; ``end_id``
    is added to every document. NULL counts as an empty text, and an empty text without
    ``end_id`` has no piece. Every row is a document, also if its ``key`` is NULL or
    repeated. No sequence needs padding: the few at the end of a shard that are shorter
    have a power of two of tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        specification = docs.sparkSession.sparkContext.broadcast(file.read())
    dealt = (docs.select(F.col(key), F.col(text).alias("_text"), likeness(text).alias("_like"))
             .repartitionByRange("_like", key).sortWithinPartitions("_like", key, "_text").drop("_like"))
    schema = StructType([dealt.schema[key], *StructType.fromDDL(
        "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")])

    def run(batches):
        encoder = LibraryEncoder(specification.value)
        first = TaskContext.get().partitionId() << 40
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def shard():
            nonlocal first
            names = pa.chunked_array([h[0] for h in held]).combine_chunks()
            flat, lengths = np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])
            held.clear()
            full = np.flatnonzero(lengths)
            if not len(full):
                return
            lengths = lengths[full]
            pieces = np.array(list(fill(Index(flat, lengths), lengths, size)), np.int64)
            document, start, length, sequence, offset = pieces.T
            begin = (np.cumsum(lengths) - lengths)[document] + start
            data = memoryview(flat.astype("<u4").tobytes())
            ids = [data[4 * a:4 * b] for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(full[document])), pa.array(start), pa.array(length),
                 pa.array(ids, pa.binary()), pa.array(lengths[document]), pa.array(first + sequence),
                 pa.array(offset)], names=schema.names)
            first += int(sequence[-1]) + 1

        for part in portions(batches, "_text"):
            flat, lengths = encoder.encode(part.column("_text").to_pylist())
            if end_id is not None:
                flat, lengths = np.insert(flat, np.cumsum(lengths), end_id), lengths + 1
            # A copy of the keys, as a slice would keep the texts beside them.
            held.append((part.column(key).take(pa.array(np.arange(part.num_rows))), flat, lengths))
            if sum(len(h[1]) for h in held) >= SHARD_TOKENS:
                yield from shard()
        if held:
            yield from shard()

    return dealt.mapInArrow(run, schema)
