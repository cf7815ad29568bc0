"""Sets of hashed word shingles, computed from whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shopmetrics.llm.arrow import bytes_and_bounds

#: Bytes of text hashed at once, beyond which a batch is cut between documents.
SLICE = 1 << 19
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_RANDOM = np.random.default_rng(11)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RANDOM.integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over the whole range, one to one."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word in lower case (A to Z only), and each text's first word."""
    inside = ~_BLANK[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    starts_text = bounds[:-1][bounds[:-1] < len(data)]
    opens[starts_text] = inside[starts_text]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    skipped = starts[0]
    data, inside, starts, bounds = data[skipped:], inside[skipped:], starts - skipped, np.maximum(bounds - skipped, 0)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    values = _BYTE[_LOWER[data]] + _STEP * (place >> 6).astype(np.uint64)
    values = mixed(values * _PLACE[place & 63])
    values[~inside] = 0
    return mixed(np.add.reduceat(values, starts)), np.searchsorted(starts, bounds)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``size`` words.

    A text of fewer words has one shingle, all of it; one without words has none.
    """
    data, bounds = bytes_and_bounds(column)
    row = 0
    while row < len(bounds) - 1:
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE, "right")) - 1)
        words, first = word_hashes(data[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row])
        whole = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            whole = mixed(whole + words[k : k + len(whole)] + _STEP)
        for a, b in zip(first, first[1:]):
            if b - a >= size:
                yield np.unique(whole[a : b - size + 1])
            elif b > a:
                short = np.array([b - a], np.uint64)
                for word in words[a:b].reshape(-1, 1):
                    short = mixed(short + word + _STEP)
                yield short
            else:
                yield np.zeros(0, np.uint64)
        row = last
