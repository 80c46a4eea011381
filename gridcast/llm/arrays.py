"""Texts as byte arrays: words, their fingerprints, and runs of positions, all in NumPy.

A column of texts is one array of UTF-8 bytes with offsets. Functions work on
such arrays whole, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; a single longer text is a block of its own.
BLOCK_BYTES = 1 << 21
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_U = np.uint64


def _random(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 64, n, dtype=_U) | _U(1)


_BYTE = _random(256, 11)
#: Other numbers for the bytes, for a second fingerprint of the same text.
OTHER_BYTE = _random(256, 12)
_LETTER = np.where(_SPACE, _U(0), _BYTE)
_STEP = 0x9E3779B97F4A7C13
_POWERS = np.cumprod(np.full(BLOCK_BYTES, _STEP, _U))
_INVERSES = np.cumprod(np.full(BLOCK_BYTES, pow(_STEP, -1, 1 << 64), _U))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (reversible)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its n texts (n + 1 numbers); no nulls."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.cast(pa.large_string()).combine_chunks()
        texts = texts if isinstance(texts, pa.Array) else texts.chunk(0)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def blocks(offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with at most ``most`` bytes together, or one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and how many words each text has.

    Words are runs of bytes other than space and the ASCII control spaces, and
    never reach over the end of a text.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    begins[filled] = inside[filled]
    ends[filled[1:] - 1] = inside[filled[1:] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.diff(np.searchsorted(starts, offsets))


def word_prints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each word."""
    out = np.empty(len(starts), _U)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        size = int(ends[last - 1] - base)
        powers, inverses = _POWERS[:size], _INVERSES
        if size > BLOCK_BYTES:  # one huge word
            powers = np.cumprod(np.full(size, _STEP, _U))
        at = starts[first:last] - base
        out[first:last] = np.add.reduceat(_LETTER[data[base:base + size]] * powers, at) * inverses[at]
        first = last
    return mixed(out + (ends - starts).astype(_U))


def gram_prints(data: np.ndarray, size: int, numbers: np.ndarray = _BYTE) -> np.ndarray:
    """A fingerprint of every ``size`` neighbouring bytes, for at most ``BLOCK_BYTES`` bytes."""
    total = np.append(_U(0), np.cumsum(numbers[data] * _POWERS[:len(data)]))
    return mixed((total[size:] - total[:-size]) * _INVERSES[:len(data) - size + 1])


def window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbours, from running minima of blocks of that size."""
    n = len(values)
    padded = np.full(-(-n // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    grid = padded.reshape(-1, size)
    forward = np.minimum.accumulate(grid, axis=1).ravel()
    backward = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n - size + 1], forward[size - 1:n])


def window_prints(prints: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A fingerprint of each run of ``size`` neighbours; ``size - 1`` fewer than ``prints``."""
    n = len(prints) - size + 1
    if n <= 0:
        return np.zeros(0, _U)
    total = np.zeros(n, _U)
    for k, factor in enumerate(_random(size, 1000 + seed)):
        total += prints[k:k + n] * factor
    return mixed(total)


def within(counts: np.ndarray, size: int) -> np.ndarray:
    """Which of ``sum(counts) - size + 1`` windows of neighbours stay in one text."""
    n = max(int(counts.sum()) - size + 1, 0)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(int(counts.sum()))
    return left[:n] >= size


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a window of ``size`` places that begins at ``starts``."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, n), -1)
    return np.cumsum(change[:n], dtype=np.int32) > 0


def word_counts(texts: pa.Array) -> np.ndarray:
    """How many words each text has."""
    data, offsets = text_bytes(texts)
    counts = [words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])[2] for a, b in blocks(offsets)]
    return np.concatenate([np.zeros(0, np.int64), *counts])
