"""Token ids in compact binary blocks (patched frame of reference).

A packed run of ids holds, as little-endian numbers: the count of ids and
of blocks (32 bits each), the byte position of every block (32 bits each),
then the blocks.  A block covers ``BLOCK`` ids, the last one maybe fewer:

- the smallest id (32 bits), the bit width ``w`` (16 bits), the number of exceptions (16 bits)
- every id less the smallest one, its low ``w`` bits, packed without gaps and filled up to a byte
- each exception's place in the block (16 bits each), then its bits above the low ``w`` (32 bits each)

``w`` is the width that ``SHARE`` of the block's ids need, so a few large
ids don't widen the whole block.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
SHARE = 0.9


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs."""
    return np.frexp(values.astype(np.float64))[1]


def pack(ids: np.ndarray) -> bytes:
    ids = np.ascontiguousarray(ids, dtype="<u4")
    n = len(ids)
    blocks = -(-n // BLOCK)
    if not n:
        return np.zeros(2, dtype="<u4").tobytes()
    full = np.concatenate([ids, np.full(blocks * BLOCK - n, ids[-1], dtype="<u4")]).reshape(blocks, BLOCK)
    low = full.min(axis=1)
    rest = full - low[:, None]
    need = _widths(rest)
    width = np.partition(need, int(SHARE * (BLOCK - 1)), axis=1)[:, int(SHARE * (BLOCK - 1))]
    width[-1] = need[-1].max()  # the last block may be short; it has no exceptions
    sizes = np.full(blocks, BLOCK)
    sizes[-1] = n - (blocks - 1) * BLOCK
    packed: list[bytes] = [b""] * blocks
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        bits = np.unpackbits(rest[own].view(np.uint8).reshape(len(own), BLOCK, 4), axis=2, bitorder="little", count=int(w))
        lines = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")
        for i, line in zip(own.tolist(), lines):
            packed[i] = line[: -(-int(sizes[i]) * int(w) // 8)].tobytes()
    row, place = np.nonzero(need > width[:, None])
    above = (rest[row, place] >> width[row].astype(np.uint32)).astype("<u4")
    cuts = np.searchsorted(row, np.arange(blocks + 1)).tolist()
    place = place.astype("<u2")
    parts = []
    for i in range(blocks):
        a, b = cuts[i], cuts[i + 1]
        parts.append(int(low[i]).to_bytes(4, "little") + int(width[i]).to_bytes(2, "little") + (b - a).to_bytes(2, "little")
                     + packed[i] + place[a:b].tobytes() + above[a:b].tobytes())
    head = np.zeros(2 + blocks, dtype="<u4")
    head[:2] = n, blocks
    head[2:] = np.cumsum([0, *map(len, parts[:-1])]) + head.nbytes
    return head.tobytes() + b"".join(parts)


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (without it); all by default."""
    n, blocks = np.frombuffer(data, dtype="<u4", count=2).tolist()
    starts = np.frombuffer(data, dtype="<u4", count=blocks, offset=8).tolist()
    out = []
    for i in range(first, blocks if last is None else min(last, blocks)):
        at, size = starts[i], min(BLOCK, n - i * BLOCK)
        low, width, odd = (int.from_bytes(data[a:b], "little") for a, b in ((at, at + 4), (at + 4, at + 6), (at + 6, at + 8)))
        at += 8
        length = -(-size * width // 8)
        bits = np.unpackbits(np.frombuffer(data, dtype=np.uint8, count=length, offset=at), count=size * width, bitorder="little")
        values = np.zeros((size, 4), dtype=np.uint8)
        if width:
            packed = np.packbits(bits.reshape(size, width), axis=1, bitorder="little")
            values[:, : packed.shape[1]] = packed
        ids = values.view("<u4")[:, 0].copy()
        at += length
        if odd:
            place = np.frombuffer(data, dtype="<u2", count=odd, offset=at)
            ids[place] |= np.frombuffer(data, dtype="<u4", count=odd, offset=at + 2 * odd) << np.uint32(width)
        out.append(ids + np.uint32(low))
    return np.concatenate(out) if out else np.empty(0, dtype="<u4")
