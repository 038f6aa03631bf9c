"""Simple-8b coding of whole numbers in 64-bit words.

The top four bits of a word select how many numbers of how many bits the other
sixty hold. A number too large for that is an escape: its word holds the place
of the number in a list kept beside the words. Every block of numbers begins
with a new word, so that blocks can be found and decoded on their own, and all
words of a batch are decoded at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from creditmart.llm.words import spans

# (numbers in a word, bits of each) of selectors 0 to 14. Selector 15 holds one
# number of 59 bits, or with its highest bit set the place of an escape.
PACKINGS = [(240, 0), (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6),
            (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30)]
SINGLE, ESCAPE = 15, np.uint64(1 << 59)
HELD = np.array([*(n for n, _ in PACKINGS), 1])
BLOCK = 4096


@dataclass
class Packed:
    """Packed lists, joined, with how many words, blocks and escapes each has.
    ``offsets`` has the word at which each block begins within its list."""

    words: np.ndarray
    word_counts: np.ndarray
    offsets: np.ndarray
    block_counts: np.ndarray
    escapes: np.ndarray
    escape_counts: np.ndarray


def _blocks(lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each list its number of blocks; of each block its list, start and end."""
    counts = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(lengths)), counts)
    starts = (np.cumsum(lengths) - lengths)[owner] + spans(np.zeros_like(counts), counts) * BLOCK
    return counts, owner, starts, np.append(starts, lengths.sum())[1:]


def pack(values: np.ndarray, lengths: np.ndarray) -> Packed:
    """Pack lists of numbers, given joined with their lengths."""
    values, lengths = np.asarray(values).astype(np.uint64), np.asarray(lengths, np.int64)
    total = len(values)
    block_counts, owner, starts, ends = _blocks(lengths)
    bits = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    # Widest number among the next 1, 2, 3, ... of each place, and with it how
    # many a word that begins there can hold.
    selector = np.full(total, SINGLE, np.uint8)
    widest, reach = bits, 1
    for code in range(len(PACKINGS) - 1, -1, -1):
        count, size = PACKINGS[code]
        if count > reach:
            further = np.zeros_like(widest)
            further[:max(0, total - count + reach)] = widest[count - reach:]
            widest, reach = np.maximum(widest, further), count
        selector[widest <= size] = code
    room = np.repeat(ends, ends - starts) - np.arange(total)
    step = np.minimum(HELD[selector], room)
    places, at, steps = [], 0, step.tolist()
    while at < total:
        places.append(at)
        at += steps[at]
    places = np.array(places, np.int64)
    codes = selector[places]
    words = codes.astype(np.uint64) << np.uint64(60)
    padded = np.append(values, np.zeros(60, np.uint64))
    for code, (count, size) in enumerate(PACKINGS):
        rows = np.flatnonzero(codes == code) if size else ()
        if len(rows):
            at, used, word = places[rows], step[places[rows]], words[rows]
            for i in range(count):
                word |= np.where(i < used, padded[at + i], 0).astype(np.uint64) << np.uint64(i * size)
            words[rows] = word
    of_list = np.searchsorted(np.cumsum(lengths), places, side="right")
    single = np.flatnonzero(codes == SINGLE)
    large = values[places[single]] >= ESCAPE
    fitting, escaped = single[~large], single[large]
    words[fitting] |= values[places[fitting]]
    word_counts = np.bincount(of_list, minlength=len(lengths))
    escape_counts = np.bincount(of_list[escaped], minlength=len(lengths))
    words[escaped] |= ESCAPE | spans(np.zeros_like(escape_counts), escape_counts).astype(np.uint64)
    offsets = np.searchsorted(places, starts) - (np.cumsum(word_counts) - word_counts)[owner]
    return Packed(words, word_counts, offsets, block_counts, values[places[escaped]],
                  escape_counts)


def unpack(packed: Packed, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all packed lists, joined."""
    lengths, words = np.asarray(lengths, np.int64), packed.words
    _, owner, starts, ends = _blocks(lengths)
    first = packed.offsets + (np.cumsum(packed.word_counts) - packed.word_counts)[owner]
    in_block = np.append(first, len(words))[1:] - first
    codes = (words >> np.uint64(60)).astype(np.int64)
    held = HELD[codes]
    before = np.cumsum(held) - held
    # Only the last word of a block may hold fewer numbers than it has room for.
    to = before + np.repeat(starts - before[first] if len(first) else starts, in_block)
    end = np.repeat(ends, in_block)
    out = np.zeros(int(lengths.sum()) + 240, np.uint64)
    for code, (count, size) in enumerate(PACKINGS):
        rows = np.flatnonzero(codes == code) if size else ()
        if len(rows):
            word, at, stop = words[rows], to[rows], end[rows]
            for i in range(count):
                # What lies beyond the end goes to the unused tail.
                out[np.where(at + i < stop, at + i, len(out) - 1)] = \
                    (word >> np.uint64(i * size)) & np.uint64((1 << size) - 1)
    single = np.flatnonzero(codes == SINGLE)
    value = words[single] & (ESCAPE - np.uint64(1))
    far = (words[single] & ESCAPE) != 0
    if far.any():
        of_list = np.repeat(np.arange(len(lengths)), packed.word_counts)[single[far]]
        base = np.cumsum(packed.escape_counts) - packed.escape_counts
        value[far] = packed.escapes[value[far].astype(np.int64) + base[of_list]]
    out[to[single]] = value
    return out[:int(lengths.sum())]
