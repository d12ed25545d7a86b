"""Words and word shingles of whole Arrow text columns as 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All work is done on the UTF-8 bytes of a batch
at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers of polynomial hashes modulo 2**64.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the byte base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        bases = np.array([BYTE_BASE, pow(BYTE_BASE, -1, 1 << 64)], dtype=np.uint64)
        table = np.repeat(bases[:, None], size, axis=1)
        table[:, 0] = 1
        _powers = tuple(np.cumprod(table, axis=1, dtype=np.uint64))
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most_bytes`` of text; a longer text stands alone."""
    ends = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield start, stop
        start = stop


def word_spans(texts: pa.Array, letters: np.ndarray | None = None
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a text column, start and end of each word in them, words per row.

    ``letters`` replaces every byte first, for example by its lower case.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw and len(texts) \
        else np.zeros(0, dtype=np.uint8)
    offsets = offsets - offsets[0]
    if letters is not None:
        data = letters[data]
    solid = ~IS_SPACE[data]
    first = np.ones(len(data) + 1, dtype=bool)
    first[1:] = ~np.append(solid, False)[:-1]
    first[offsets] = True
    starts = np.flatnonzero(solid & first[:-1])
    after = np.append(~solid, True)
    after[offsets] = True
    ends = np.flatnonzero(after[1:] & solid) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    return data, starts, ends, counts


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each span."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of each text in order, and the number of words per row.

    Null and blank texts have no words. ``lower`` folds A-Z to a-z first.
    """
    data, starts, ends, counts = word_spans(texts, LOWER if lower else None)
    return hash_spans(data, starts, ends), counts


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each row, and runs per row.

    A row with fewer words has one shingle, its whole sequence; a row without
    words has none.
    """
    ends = np.cumsum(counts)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begin = np.repeat(ends - counts - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
    end = np.repeat(ends, runs)
    padded = np.append(hashes, np.zeros(size, dtype=np.uint64))
    out = np.zeros(len(begin), dtype=np.uint64)
    for k in range(size):
        out = out * WORD_BASE + np.where(begin + k < end, padded[begin + k], np.uint64(0))
    return mix(out), runs
