"""Vectorised helpers over the UTF-8 bytes of an Arrow text column.

Tasks that look at every byte or word of a corpus work on the column's own
buffer in blocks of a few hundred kilobytes, so memory stays flat however long
a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd 64-bit multipliers of the name mixing below.
MIX_LEFT = np.uint64(0x9E3779B97F4A7C15)
MIX_RIGHT = np.uint64(0xC2B2AE3D27D4EB4F)
SHIFT = np.uint64(29)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets (one more than rows) and the bytes of a text column; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if len(column) == 0 or offsets is None:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    ends = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind().itemsize).astype(np.int64)
    if data is None or ends[-1] == ends[0]:
        return ends - ends[0], np.zeros(0, np.uint8)
    return ends - ends[0], np.frombuffer(data, np.uint8, ends[-1] - ends[0], ends[0])


def pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit name for each pair of names; equal pairs get equal names."""
    name = left * MIX_LEFT
    name += right * MIX_RIGHT
    name ^= name >> SHIFT
    return name


def row_blocks(offsets: np.ndarray, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Runs of whole rows of at most `most_bytes` bytes together, or one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one run after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def byte_table(wanted) -> np.ndarray:
    return np.array([wanted(b) for b in range(256)])


#: A-Z as a-z, every other byte as it is.
LOWER = byte_table(lambda b: b + 32 if 65 <= b <= 90 else b).astype(np.uint8)
#: Bytes of words: digits, letters and everything beyond ASCII.
IS_WORD = byte_table(lambda b: 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)
#: A random 64-bit name for each byte value.
BYTE_NAMES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)
#: Odd, so that it has an inverse modulo 2^64.
BASE = 0x5851F42D4C957F2D
WORD_BLOCK = 1 << 16


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


POWERS = _powers(BASE, WORD_BLOCK)
INVERSE_POWERS = _powers(pow(BASE, -1, 2**64), WORD_BLOCK)


def words(offsets: np.ndarray, data: np.ndarray, word_bytes: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit name of each lower-cased word, a run of `word_bytes`; no word crosses a row's end."""
    is_word = np.zeros(len(data) + 2, bool)
    is_word[1:-1] = word_bytes[data]
    edges = is_word[1:] != is_word[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    inner = np.unique(inner[is_word[inner] & is_word[inner + 1]])  # words that meet at a row's end
    bounds = np.sort(np.concatenate((np.flatnonzero(edges), inner, inner)))
    starts, ends = bounds[::2], bounds[1::2]
    names = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = int(np.searchsorted(ends, at + WORD_BLOCK - 1, "right"))
        if last <= first:  # a single word longer than a block
            names[first] = _long_name(data[at : ends[first]])
            first += 1
            continue
        part = BYTE_NAMES[LOWER[data[at : ends[last - 1]]]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * POWERS[: len(part)], out=sums[1:])
        begin = starts[first:last] - at
        names[first:last] = (sums[ends[first:last] - at] - sums[begin]) * INVERSE_POWERS[begin]
        first = last
    names ^= names >> SHIFT
    return starts, ends, names * MIX_LEFT


def _long_name(data: np.ndarray) -> np.uint64:
    total, shift = np.uint64(0), 1
    for at in range(0, len(data), WORD_BLOCK):
        part = BYTE_NAMES[LOWER[data[at : at + WORD_BLOCK]]]
        total += np.sum(part * POWERS[: len(part)], dtype=np.uint64) * np.uint64(shift)
        shift = shift * pow(BASE, WORD_BLOCK, 2**64) % 2**64
    return total


def phrase_names(names: np.ndarray, length: int) -> np.ndarray:
    """One name for every run of `length` names, built from runs of doubling length."""
    reach = 1
    while 2 * reach <= length:
        names = pair_names(names[:-reach], names[reach:]) if len(names) > reach else names[:0]
        reach *= 2
    rest = length - reach
    if rest:
        names = pair_names(names[:-rest], names[rest:]) if len(names) > rest else names[:0]
    return names
