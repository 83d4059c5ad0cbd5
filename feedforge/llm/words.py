"""Words of whole Arrow batches as numbers: positions and 64-bit hashes, found without a Python loop.

Texts are taken as UTF-8 bytes. What separates words is a set of byte values, so
a separator table of 256 entries says everything; letters A-Z hash like a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at once; a longer text is taken alone.
GROUP_BYTES = 1 << 22
#: Bytes hashed at once.
BLOCK_BYTES = 1 << 18


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of the bytes within the given inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: White space; and everything in ASCII that is neither a digit nor a letter.
SPACE = separators((0x20, 0x20), (0x09, 0x0D))
PUNCTUATION = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


class Texts(NamedTuple):
    data: np.ndarray  # the bytes of some texts, one after the other
    bounds: np.ndarray  # where each text begins, and the end


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray  # index of each text's first word, and the number of words


def text_groups(column: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Row ranges of a string column holding about ``size`` bytes each, with their bytes. NULL is ''."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last, Texts(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def text_parts(column: pa.Array, ends: np.ndarray, size: int = GROUP_BYTES) -> Iterator[tuple[np.ndarray, Texts]]:
    """Like ``text_groups``, but a text of more than ``size`` bytes comes in parts, cut at bytes of the table ``ends``.

    Each group has the row of every text in it. The bytes at which a text is cut are
    left out; between two bytes of ``ends`` it stays whole.
    """
    for first, last, texts in text_groups(column, size):
        at, n = 0, len(texts.data)
        while last == first + 1 and n - at > size:
            stop = at + size
            while stop < n and not ends[texts.data[stop - size : stop]].any():
                stop += size
            found = np.flatnonzero(ends[texts.data[stop - size : stop]])
            if not len(found):
                break
            cut = stop - size + int(found[-1])
            yield np.array([first]), Texts(texts.data[at:cut], np.array([0, cut - at]))
            at = cut + 1
        yield np.arange(first, last), Texts(texts.data[at:], np.maximum(texts.bounds - at, 0))


def find_words(texts: Texts, between: np.ndarray) -> Words:
    """Words are the longest runs of bytes that are no separators; none crosses texts."""
    inside = ~between[texts.data]
    n = len(inside)
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    inner = texts.bounds[(texts.bounds > 0) & (texts.bounds < n)]
    starts[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(start, end, np.searchsorted(start, texts.bounds))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
#: For a second hash that doesn't depend on the first.
CHECK_CODES = mixed(FOLDED_CODES)
STEP = 0xD1342543DE82EF95


def powers(step: int, n: int) -> np.ndarray:
    """step ** 0 .. step ** (n - 1) modulo 2 ** 64."""
    out = np.full(n, step, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = FOLDED_CODES) -> np.ndarray:
    """64-bit hashes of the bytes [start, end) of ``data``; starts ascend."""
    out = np.empty(len(start), np.uint64)
    most = min(int((end - start).max(initial=0)) + BLOCK_BYTES, len(data))
    ahead, back = powers(STEP, most), powers(pow(STEP, -1, 1 << 64), most)
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(start, start[first] + BLOCK_BYTES)))
        low, high = int(start[first]), int(end[first:last].max())
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * ahead[: high - low], out=sums[1:])
        a, b = start[first:last] - low, end[first:last] - low
        out[first:last] = mixed((sums[b] - sums[a]) * back[a] + (b - a).astype(np.uint64))
        first = last
    return out


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` following numbers."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(STEP) + hashes[i : i + n]
    return mixed(out)
