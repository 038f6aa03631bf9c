"""Words as 64-bit hashes, for a whole batch of texts at once.

Two of a billion different words share a hash with a probability of about 3 %;
within one pair of documents it practically never happens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from creditmart.llm.words import spans

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
INK = np.ones(256, bool)  # bytes that belong to words; white space is ASCII only
INK[[0x20, *range(0x09, 0x0E)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of a well-known generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def keys(places: np.ndarray) -> np.ndarray:
    return mix((places.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


POSITION_KEYS = keys(np.arange(4096))


def hashed_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, A to Z in lower case, and the
    number of words in each text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    counts = np.zeros(len(texts), np.int64)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), counts
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    ink = INK[data]
    fresh = np.ones(len(data), bool)  # the byte before is white space or of another text
    fresh[1:] = ~ink[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(ink & fresh)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    solid = np.flatnonzero(ink)
    first = np.searchsorted(solid, starts)
    lengths = np.diff(np.append(first, len(solid)))
    place = spans(np.zeros_like(lengths), lengths)
    key = POSITION_KEYS[np.minimum(place, len(POSITION_KEYS) - 1)]
    far = place >= len(POSITION_KEYS)
    if far.any():
        key[far] = keys(place[far])
    letters = LOWER[data[solid]].astype(np.uint64) + np.uint64(1)
    hashes = mix(np.add.reduceat(letters * key, first) + lengths.astype(np.uint64))
    return hashes, np.diff(np.searchsorted(starts, offsets))
