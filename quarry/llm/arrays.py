"""Texts as flat numpy arrays: batches of bounded size, word hashes, n-gram keys.

Arrow hands a column of texts over as one block of UTF-8 bytes plus offsets.
The helpers here work on that block directly, so a task spends no Python
steps on single words.

A word is a run of ASCII letters and digits and of all non-ASCII characters;
ASCII case does not matter. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT = 1 << 20
ROWS = 1024
GOLDEN = np.uint64(0x9E3779B97F4A7C15)

_BYTES = np.arange(256)
IN_WORD = (_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mix((LOWER.astype(np.uint64) + np.uint64(1)) * GOLDEN)
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SEGMENT + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``values[start:end]``, equal for equal spans.

    ``values`` are 64-bit codes of the characters. One running sum gives every
    span's polynomial; dividing by the base's power makes it independent of
    the position. Modulo 2**64 an odd base always has an inverse.
    """
    up, down = _POWERS.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the offsets of the n texts (n + 1)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def portions(batches: Iterable[pa.RecordBatch], text: int = -1, size: int = SEGMENT // 2, rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of at most ``rows`` rows and ``size`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text if text >= 0 else batch.num_columns + text)
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = min(begin + rows, max(begin + 1, int(np.searchsorted(ends, before + size, side="right"))))
            yield batch.slice(begin, end - begin)
            begin = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte's position of every word of every text, in order."""
    hashes, places, low = [], [], 0
    while low < len(data):
        high = min(low + SEGMENT, len(data))
        while high < len(data):  # never cut inside a word
            gaps = np.flatnonzero(~IN_WORD[data[low:high]])
            if len(gaps):
                high = low + int(gaps[-1]) + 1
                break
            high = min(high + SEGMENT, len(data))
        part = data[low:high]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = IN_WORD[part]
        first = np.zeros(len(part) + 1, bool)
        first[offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high)] - low] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
        hashes.append(span_hashes(_VALUE[part], starts, ends))
        places.append(starts + low)
        low = high
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(places)


def shingles(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``length`` words and the text each belongs to.

    ``bounds`` are the n + 1 offsets of the texts in ``words``. A shorter text
    that has words gives one key of all its words.
    """
    count = np.diff(bounds)
    owner = np.repeat(np.arange(len(count)), count)
    left = np.repeat(bounds[1:], count) - np.arange(len(words))
    keys = np.zeros(len(words), np.uint64)
    for step in range(length):
        later = np.zeros(len(words), np.uint64)
        later[:max(0, len(words) - step)] = words[step:]
        keys = mix(keys * GOLDEN + np.where(left > step, later, np.uint64(step)))
    position = np.arange(len(words)) - np.repeat(bounds[:-1], count)
    whole = (left >= length) | (position == 0)
    return keys[whole], owner[whole]
