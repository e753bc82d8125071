"""Whole batches of texts as numpy arrays: slicing, words, hashes and distinct word windows.

The functions work on the UTF-8 bytes of an Arrow string column, so a batch costs a few array
passes instead of a Python loop per word. A word is a run of bytes other than the space and the
control characters U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts in one slice at most, so that a text's index fits the upper 16 bits of a key.
MAX_TEXTS = 1 << 16
HASH_BITS = np.uint64(48)
LOW = np.uint64((1 << 48) - 1)

IS_GAP = np.zeros(256, dtype=bool)
IS_GAP[[0x20, *range(0x09, 0x0E)]] = True
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones((2, 1), dtype=np.uint64)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``size`` bytes of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < batch.num_rows:
            base = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
            stop = min(stop, start + MAX_TEXTS - 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (plus the end); null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), at - at[0]
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every word; words never cross from one text into the next."""
    solid = ~IS_GAP[data]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(n: int) -> np.ndarray:
    """Rows of the first ``n`` powers of an odd number and of its inverse modulo 2^64."""
    global _powers
    if _powers.shape[1] < n:
        factors = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], dtype=np.uint64)
        steps = np.repeat(factors, max(n, 1 << 21), axis=1)
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; equal bytes hash alike wherever they stand."""
    table = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * table[0, :len(data)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * table[1, starts] + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and key of every run of ``width`` words inside one text.

    A key holds the text's index in its upper 16 bits and a 48-bit hash of the run below.
    """
    n = max(0, len(hashes) - width + 1)
    at = np.flatnonzero(owner[:n] == owner[width - 1:width - 1 + n])
    total = np.full(len(at), width, dtype=np.uint64)
    for k in range(width):
        total = mix(total * np.uint64(0x2545F4914F6CDD1D) + hashes[at + k])
    return at, (owner[at].astype(np.uint64) << HASH_BITS) | (total & LOW)


def shingle_keys(data: np.ndarray, offsets: np.ndarray, width: int, fold_case: bool = True) -> np.ndarray:
    """Sorted distinct window keys of every text (see :func:`windows`).

    A text with fewer than ``width`` words, but at least one, has its whole word sequence as its
    only window. ``fold_case`` lower-cases A-Z first.
    """
    if fold_case:
        data = TO_LOWER[data]
    starts, ends, owner = word_bounds(data, offsets)
    hashes = span_hashes(data, starts, ends)
    keys = [windows(hashes, owner, width)[1]]
    counts = np.bincount(owner, minlength=len(offsets) - 1)
    for short in range(1, width):
        whole = counts[owner] == short
        keys.append(windows(hashes[whole], owner[whole], short)[1])
    keys = np.sort(np.concatenate(keys))
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
