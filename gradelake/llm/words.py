"""Words of whole texts as arrays, for functions run by ``mapInArrow``.

The functions work on the UTF-8 bytes of many texts at once.  A piece holds a
few megabytes of text (or one longer text), which bounds a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE, _BASE_INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


class Words(NamedTuple):
    """Words of a piece: byte positions, hashes, and each text's first word
    (with one entry more than there are texts)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    offsets: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(batches: Iterator[pa.RecordBatch], text: int, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of column ``text`` stay near ``limit``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(text))[1][1:]
        at = 0
        while at < len(ends):
            base = ends[at - 1] if at else ends[0] * 0
            to = max(at + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; a null has no bytes."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


class _Powers:
    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, PIECE_BYTES + 1)
            grown = []
            for base in (_BASE, _BASE_INVERSE):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                grown.append(np.multiply.accumulate(steps))
            if size > 4 * PIECE_BYTES:  # a very long text: don't keep its tables
                return grown[0], grown[1]
            cls.up, cls.down = grown
        return cls.up, cls.down


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte runs ``data[start:end]``."""
    up, down = _Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start])


def split_words(column: pa.Array, lower: bool) -> Words:
    """Words ``[^\\x20\\x09-\\x0D]+`` of every text, A-Z lower-cased on request."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~_SPACES[data]
    begins = solid[1:-1] & ~solid[:-2]
    ends = solid[1:-1] & ~solid[2:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]  # a word ends with its text
    begins[cuts] = solid[1:-1][cuts]
    ends[cuts - 1] = solid[1:-1][cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = span_hashes(data, start, end)
    return Words(data, start, end, hashes, np.searchsorted(start, offsets), offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; the last ones run past the end and
    hold what is left."""
    total = np.zeros(len(hashes), np.uint64)
    factor = 1
    for k in range(min(size, len(hashes))):
        total[: len(hashes) - k] += hashes[k:] * np.uint64(factor)
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
    return mixed(total)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct ``size``-word shingles of each text; a shorter text is
    one shingle, a text without words has none."""
    runs = windows(words.hashes, size)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            yield windows(words.hashes[a:b], size)[:1]
        else:
            yield runs[:0]
