"""Hashes of the words of many texts at once, with numpy.

A batch of texts becomes one byte array.  Words are runs of bytes other
than the six ASCII white-space characters; A-Z count as a-z.  A word's hash is a
polynomial over its bytes modulo 2**64, taken from running sums, so no
Python code runs per word.  Equal words have equal hashes on every
machine.
"""

from __future__ import annotations

import ctypes
from typing import NamedTuple

import numpy as np
import zstandard
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CORE = np.zeros(256, dtype=bool)
_CORE[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers (an invertible function)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[65:91] = _BYTE[97:123]
_powers = {}


def power(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to at least ``n``; kept between calls up to 4 million."""
    have = _powers.get(int(base))
    if have is None or len(have) <= n:
        size = max(n + 1, 1 << 16)
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= 4_000_000:
            _powers[int(base)] = have
    return have[: n + 1]


class Words(NamedTuple):
    hashes: np.ndarray  # of every word of all texts, in order
    starts: np.ndarray  # byte position in ``data``
    ends: np.ndarray
    bounds: np.ndarray  # words bounds[i] to bounds[i + 1] belong to text i
    data: np.ndarray  # all texts as UTF-8, a space after each
    cut: np.ndarray  # the mark (its byte) that was cut off each word's end, or 0


def hashed_words(texts: list[str | None], cut: tuple[int, ...] = ()) -> Words:
    """The words of ``texts``; a null text is an empty one.

    One of the bytes ``cut`` at a word's end, after an ASCII letter or digit, doesn't belong to the word.
    """
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join([*raw, b""]) or b" ", dtype=np.uint8)
    at = np.zeros(len(raw) + 1, dtype=np.int64)
    np.cumsum([len(r) + 1 for r in raw], out=at[1:])
    gap = _SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True])).view(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    marks = np.zeros(len(ends), dtype=np.uint8)
    if cut and len(ends):
        last = data[ends - 1]
        marks = np.where(_CORE[data[np.maximum(ends - 2, 0)]] & (ends - starts > 1) & np.isin(last, cut), last, 0)
        ends = ends - (marks > 0)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * power(BASE, len(data) - 1), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * power(INVERSE, len(data))[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, at), data, marks)


def release_memory() -> None:
    """Return freed memory to the system; Spark keeps Python workers for later tasks, which would otherwise hold on to it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def batches(frame, most: int = 1_000_000, text: str = "text"):
    """Cut a pandas frame into runs of rows with about ``most`` characters of text, and release memory after the last."""
    if not len(frame):
        return
    size = frame[text].str.len().fillna(0).to_numpy().cumsum() // most
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1), len(frame)]
    for a, b in zip(cuts, cuts[1:]):
        yield frame.iloc[a:b]
    release_memory()


def packed_numbers(numbers: np.ndarray) -> bytes:
    """Whole numbers in 64 bits, compressed byte by byte from the lowest to the highest."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpacked_numbers(data: bytes) -> np.ndarray:
    """The numbers that ``packed_numbers`` was given."""
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1).T).view("<i8").ravel()
