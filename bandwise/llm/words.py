"""Hashes of the words of whole texts, computed on Arrow buffers.

A word is a run of characters other than the space and the control characters
from tab to carriage return; the letters A-Z count as a-z.  Words are hashed in
bulk by numpy, so no Python string is made for any of them, and in blocks, so a
text of any length needs little memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18
SPACES = b" \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all 64 bits, one to one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32
_VALUE = mix(_LOWER + 1)
_IN_WORD = ~np.isin(np.arange(256), list(SPACES))
_BASE = 0x9E3779B97F4A7C15


def _power_table(base: int) -> np.ndarray:
    """Powers of an odd base modulo 2**64."""
    run = np.full(BLOCK, base, np.uint64)
    run[0] = 1
    return np.multiply.accumulate(run)


_POWER, _INVERSE = _power_table(_BASE), _power_table(pow(_BASE, -1, 1 << 64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the bounds of each text; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), bounds


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 16 * BLOCK) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that each holds about ``size`` bytes of text."""
    for batch in batches:
        _, bounds = utf8(batch[column])
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def _block_end(data: np.ndarray, bounds: np.ndarray, start: int) -> int:
    """Where a block from ``start`` ends: at a text's end or after white space.  It is
    empty if one word fills it."""
    end = start + BLOCK
    if end >= bounds[-1]:
        return int(bounds[-1])
    text_end = int(bounds[np.searchsorted(bounds, end, "right") - 1])
    if text_end > start:
        return text_end
    gaps = np.flatnonzero(~_IN_WORD[data[start:end]])
    return start + int(gaps[-1]) + 1 if len(gaps) else start


def _long_word(data: np.ndarray, start: int, text_end: int) -> tuple[np.uint64, int]:
    """Hash and end of a word of any length, read block by block."""
    total, at = 0, start
    while at < text_end:
        block = data[at:min(at + BLOCK, text_end)]
        gaps = np.flatnonzero(~_IN_WORD[block])
        block = block[:gaps[0]] if len(gaps) else block
        total += int((_VALUE[block] * _POWER[:len(block)]).sum()) * pow(_BASE, at - start, 1 << 64)
        at += len(block)
        if len(gaps):
            break
    return mix(np.array([total % (1 << 64)], np.uint64)), at


def word_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, and each text's bounds in them."""
    data, bounds = utf8(column)
    hashes, starts, ends = [], [], []
    at = int(bounds[0])
    while at < bounds[-1]:
        stop = _block_end(data, bounds, at)
        if stop == at:
            value, stop = _long_word(data, at, int(bounds[np.searchsorted(bounds, at, "right")]))
            hashes.append(value)
            starts.append(np.array([at]))
            ends.append(np.array([stop]))
            at = stop
            continue
        block = data[at:stop]
        inside = _IN_WORD[block]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        lo, hi = np.searchsorted(bounds, [at, stop])
        heads = bounds[lo:hi] - at
        heads = heads[(heads > 0) & (heads < len(block))]
        first[heads] = inside[heads]
        last[heads - 1] = inside[heads - 1]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_VALUE[block] * _POWER[:len(block)], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * _INVERSE[first]))
        starts.append(first + at)
        ends.append(last + at)
        at = stop
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(bounds), np.int64)
    starts = np.concatenate(starts)
    return np.concatenate(hashes), starts, np.concatenate(ends), np.searchsorted(starts, bounds)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and each text's bounds in them."""
    hashes, _, _, bounds = word_spans(column)
    return hashes, bounds


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each window of ``size`` consecutive words."""
    count = max(0, len(hashes) - size + 1)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + count]
    return mix(total)
