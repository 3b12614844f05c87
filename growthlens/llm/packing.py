"""Patched frame-of-reference packing of token ids.

Ids are cut into blocks. A block stores its minimum, the differences to it at a
width that most of them fit, and a list of exceptions: the place and the upper
bits of each difference that needs more. Blocks vary in size, so a file also
lists where each begins.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
FITTING = 0.9
_HEAD = 7


def pack(ids: np.ndarray, fitting: float = FITTING) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all blocks and the size of each; the last block is filled up with its last id.

    A block is: minimum (4 bytes), width (1), number of exceptions (2), packed
    differences, places (1 each), upper bits (4 each); little-endian.
    ``fitting`` is the share of a block's differences that must fit its width.
    """
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    full = np.pad(ids.astype(np.uint32), (0, blocks * BLOCK - len(ids)), "edge").reshape(blocks, BLOCK)
    least = full.min(1)
    rest = full - least[:, None]
    need = np.frexp(rest.astype(np.float64))[1]
    width = np.partition(need, int(np.ceil(fitting * BLOCK)) - 1, axis=1)[:, int(np.ceil(fitting * BLOCK)) - 1]
    beyond = need > width[:, None]
    exceptions = beyond.sum(1)
    size = _HEAD + width * (BLOCK // 8) + exceptions * 5
    start = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), np.uint8)
    out[start[:, None] + np.arange(4)] = least.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[start + 4] = width
    out[start[:, None] + np.arange(5, 7)] = exceptions.astype("<u2").view(np.uint8).reshape(-1, 2)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        bits = np.unpackbits(rest[own].astype("<u4").view(np.uint8).reshape(len(own), BLOCK, 4), axis=2, count=int(w), bitorder="little")
        out[(start[own] + _HEAD)[:, None] + np.arange(w * BLOCK // 8)] = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")
    row, place = np.nonzero(beyond)
    nth = np.arange(len(row)) - (np.cumsum(exceptions) - exceptions)[row]
    at = start[row] + _HEAD + width[row] * (BLOCK // 8)
    out[at + nth] = place
    upper = (rest[row, place] >> width[row].astype(np.uint32)).astype("<u4")
    out[(at + exceptions[row] + 4 * nth)[:, None] + np.arange(4)] = upper.view(np.uint8).reshape(-1, 4)
    return out, size


def unpack(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Ids of the blocks that begin at ``start`` in ``data``."""
    least = np.ascontiguousarray(data[start[:, None] + np.arange(4)]).view("<u4")
    width = data[start + 4].astype(np.int64)
    exceptions = np.ascontiguousarray(data[start[:, None] + np.arange(5, 7)]).view("<u2")[:, 0].astype(np.int64)
    rest = np.zeros((len(start), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        packed = data[(start[own] + _HEAD)[:, None] + np.arange(w * BLOCK // 8)]
        bits = np.zeros((len(own), BLOCK, 32), np.uint8)
        bits[:, :, :w] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(own), BLOCK, w)
        rest[own] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    row = np.repeat(np.arange(len(start)), exceptions)
    nth = np.arange(len(row)) - (np.cumsum(exceptions) - exceptions)[row]
    at = start[row] + _HEAD + width[row] * (BLOCK // 8)
    place = data[at + nth]
    upper = np.ascontiguousarray(data[(at + exceptions[row] + 4 * nth)[:, None] + np.arange(4)]).view("<u4")[:, 0]
    rest[row, place] |= upper << width[row].astype(np.uint32)
    return (rest + least).reshape(-1)
