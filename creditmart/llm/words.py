"""Text split into words inside a task, with each distinct word worked on once.

Natural text repeats its words, so the costly step (tokenising, scoring) runs
on a batch's new words only and everything else is a table lookup.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Unicode white space, as byte-level tokenizers split on it. Python's own \s
# also takes the separators U+001C to U+001F.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space followed by a run of other characters. No token of a byte-level
# vocabulary reaches over the start of such a chunk.
CHUNKS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

# Distinct words a task remembers before it starts afresh; bounds its memory.
MEMORY_WORDS = 300_000


class WordNumbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number

    def of(self, words: Iterable, count: int) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, count)

    def since(self, known: int) -> list:
        """What was added after the first ``known`` words, in order."""
        return list(islice(reversed(self), len(self) - known))[::-1]


def grown(array: np.ndarray, size: int) -> np.ndarray:
    """``array`` with room for ``size`` items, doubled if it has to move."""
    if size <= len(array):
        return array
    larger = np.empty(2 * size, array.dtype)
    larger[:len(array)] = array
    return larger


class Ragged:
    """Integer lists of different lengths, kept as one flat array that grows."""

    def __init__(self, dtype=np.int32):
        self.flat = np.empty(1024, dtype)
        self.starts = np.zeros(1024, np.int64)
        self.size = 0

    def __len__(self) -> int:
        return self.size

    def extend(self, flat: np.ndarray, lengths: np.ndarray) -> None:
        used, size = self.starts[self.size], self.size + len(lengths)
        self.flat = grown(self.flat, used + len(flat))
        self.starts = grown(self.starts, size + 1)
        self.flat[used:used + len(flat)] = flat
        self.starts[self.size + 1:size + 1] = used + np.cumsum(lengths)
        self.size = size

    def lengths(self, rows: np.ndarray) -> np.ndarray:
        return self.starts[rows + 1] - self.starts[rows]

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The lists at ``rows``, one after the other."""
        return self.flat[spans(self.starts[rows], self.lengths(rows))]


class WordLists:
    """An integer list for each word, found once while the word is remembered.

    When there are more than ``memory`` words, the half asked for most stays.
    """

    def __init__(self, find: Callable[[list], tuple[np.ndarray, np.ndarray]], memory: int):
        self.find, self.memory = find, memory
        self.numbers, self.lists, self.uses = WordNumbers(), Ragged(), np.zeros(0, np.int64)

    def _forget(self) -> None:
        kept = np.zeros(len(self.numbers), bool)
        kept[np.argsort(-self.uses, kind="stable")[:self.memory // 2]] = True
        rows, numbers, lists = np.flatnonzero(kept), WordNumbers(), Ragged()
        numbers.update(zip(compress(self.numbers, kept.tolist()), range(len(rows)), strict=True))
        lists.extend(self.lists.take(rows), self.lists.lengths(rows))
        self.numbers, self.lists, self.uses = numbers, lists, self.uses[rows] // 2

    def rows(self, words: Iterable, count: int) -> np.ndarray:
        """Where in ``lists`` those of ``count`` words are, until the next call."""
        if len(self.numbers) > self.memory:
            self._forget()
        rows = self.numbers.of(words, count)
        if new := self.numbers.since(len(self.lists)):
            self.lists.extend(*self.find(new))
        uses = np.bincount(rows, minlength=len(self.numbers))
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        return rows


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start and length, joined."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each run of ``lengths`` values; 0 for an empty run."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype),
                            np.cumsum(values, axis=0)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def portions(batches: Iterable[pa.RecordBatch], column: str,
             size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text (or list
    elements), or one row: a run of very long texts then needs no more memory
    than others."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
        cuts = np.cumsum(sizes, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(cuts)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            yield batch.slice(start, end - start)
        # Arrow would keep what is free again, in every idle Python worker.
        pa.default_memory_pool().release_unused()


def int_lists(flat: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def with_columns(df: DataFrame, source: str, fields: str,
                 start: Callable[[], Callable[[pa.Array], list[pa.Array]]],
                 drop_source: bool = False) -> DataFrame:
    """``df`` with columns computed from ``source`` by Python in the tasks.

    ``fields`` declares the new columns; like ``withColumn``, they replace
    columns of the same name. Each task calls ``start`` once, and what it
    returns for every batch.
    """
    added = StructType.fromDDL(fields)
    names = {f.name.lower() for f in added} | ({source.lower()} if drop_source else set())
    kept = [f for f in df.schema if f.name.lower() not in names]
    schema = StructType([*kept, *added])

    def run(batches):
        step = start()
        for part in portions(batches, source):
            columns = [part.column(f.name) for f in kept] + step(part.column(source))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.mapInArrow(run, schema)
