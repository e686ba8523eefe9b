"""Splitting and hashing the words of many texts at once with numpy.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
A word's 64-bit hash is a polynomial over its bytes, so one running sum over
all bytes gives the hashes of all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed together; a longer text stands alone.
CHUNK_BYTES = 2_000_000

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def chunks(batch: pa.RecordBatch, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes of ``text``."""
    lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts and the last
    one ends.  Missing texts are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def tables() -> tuple[np.ndarray, np.ndarray]:
    """Lower case and white space by byte."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    return lower, space


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all its bits; different hashes stay different."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_words(column: pa.Array, letters: bool = False,
               beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and at which of them
    each text starts and the last one ends.  With ``letters``, words end at
    every ASCII character but letters and digits.  With ``beginnings``, the
    hashes have a second dimension: the word, then its first so many bytes."""
    data, offsets = text_bytes(column)
    if not len(data):
        shape = (0, 1 + len(beginnings)) if beginnings else 0
        return np.zeros(shape, np.uint64), np.zeros(len(offsets), np.int64)
    lower, is_space = tables()
    if letters:
        is_space = np.arange(256) < 128
        is_space[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
    space = is_space[data]
    filled = offsets[:-1] < offsets[1:]
    before = np.concatenate(([True], space[:-1]))
    before[offsets[:-1][filled]] = True
    after = np.concatenate((space[1:], [True]))
    after[offsets[1:][filled] - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lower[data].astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    if beginnings:
        hashes = np.column_stack([hashes, *(
            mix((sums[np.minimum(ends, starts + n)] - sums[starts]) * down[starts])
            for n in beginnings)])
    return hashes, np.searchsorted(starts, offsets)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Which text each item belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
