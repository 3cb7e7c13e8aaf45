"""Word fingerprints for whole Arrow string columns.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D,
with A-Z lower-cased.  Every word becomes a 64-bit fingerprint.  The work is
NumPy arithmetic on the column's own byte buffer, a few megabytes at a time, so
cost and memory do not depend on how many words a text has.  Equal words always
get equal fingerprints; two different words share one with a chance of about
2**-60, which the callers accept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are processed together until they fill this many bytes.
CHUNK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each byte: is it white space, and the code of its lower-case form."""
    space = np.zeros(256, bool)
    space[[0x20, 9, 10, 11, 12, 13]] = True
    lower = np.arange(256)
    lower[65:91] += 32
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    return space, codes[lower]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd multiplier, and of its inverse, modulo 2**64."""
    def series(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return series(_MULTIPLIER), series(pow(_MULTIPLIER, -1, 1 << 64))


def fingerprints(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of adjacent texts, and where each text's begin.

    ``data`` holds the texts' UTF-8 bytes, ``bounds`` their n + 1 offsets.  Text
    i owns the fingerprints from ``begin[i]`` up to ``begin[i + 1]``.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    space, codes = _byte_tables()
    blank = space[data]
    before = np.empty(len(data), bool)
    before[0], before[1:] = True, blank[:-1]
    before[bounds[bounds < len(data)]] = True
    after = np.empty(len(data), bool)
    after[-1], after[:-1] = True, blank[1:]
    after[bounds[bounds > 0] - 1] = True
    starts = np.flatnonzero(before & ~blank)
    ends = np.flatnonzero(after & ~blank) + 1
    size = CHUNK_BYTES
    while size < len(data) + 1:
        size *= 2
    power, inverse = _powers(size)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(codes[data] * power[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, bounds)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets behind a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    where = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), where


def chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of texts of about ``CHUNK_BYTES``.

    Yields the run's first and last row (exclusive), its bytes and offsets.  A
    longer text forms a run of its own and stays whole.
    """
    data, offsets = text_bytes(column)
    low = 0
    while low < len(offsets) - 1:
        high = int(np.searchsorted(offsets, offsets[low] + CHUNK_BYTES, "right")) - 1
        high = min(max(high, low + 1), len(offsets) - 1)
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def word_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word fingerprints and text starts of each run of texts."""
    for low, _, data, bounds in chunks(column):
        yield low, *fingerprints(data, bounds)
