"""CRC-32C of many records at once.

A checksum is linear, so the checksums of equal-sized pieces combine pairwise:
advance the left one over as many zero bytes as the right one is long, then xor.
Each level of that tree is a few table look-ups on whole arrays.
"""

from __future__ import annotations

import numpy as np

PIECE = 64
AT_ONCE = 1 << 20


def _tables() -> tuple[np.ndarray, list[np.ndarray]]:
    of_byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        of_byte = np.where(of_byte & 1, (of_byte >> 1) ^ np.uint32(0x82F63B78), of_byte >> 1)
    unit = np.arange(256, dtype=np.uint32)
    one = np.stack([(x >> 8) ^ of_byte[x & 255] for x in (unit << s for s in (0, 8, 16, 24))])
    skips = [one]
    for _ in range(40):
        skips.append(np.stack([_skip(skips[-1], row) for row in skips[-1]]))
    return of_byte, skips


def _skip(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


OF_BYTE, SKIPS = _tables()


def _advance(crc: np.ndarray, steps: np.ndarray, first: int) -> np.ndarray:
    """Advance each checksum over ``steps * 2**first`` zero bytes."""
    bit = 0
    while (steps >> bit).any():
        on = (steps >> bit) & 1 == 1
        crc[on] = _skip(SKIPS[first + bit], crc[on])
        bit += 1
    return crc


def crc32c(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The CRC-32C of every record ``data[offsets[i]:offsets[i + 1]]`` of a byte array."""
    sizes = np.diff(offsets)
    if not len(sizes):
        return np.zeros(0, np.uint32)
    half = len(sizes) // 2
    if half and offsets[-1] - offsets[0] > AT_ONCE:
        return np.concatenate((crc32c(data, offsets[: half + 1]), crc32c(data, offsets[half:])))
    pieces = np.maximum(1, -(-sizes // PIECE))
    ends = np.cumsum(pieces)
    padded = np.zeros(int(ends[-1]) * PIECE, np.uint8)
    for end, a, b in zip((ends * PIECE).tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        padded[end - (b - a): end] = data[a:b]
    crc, level = OF_BYTE[padded], 0
    while PIECE >> level > 1:
        crc = _skip(SKIPS[level], crc[0::2]) ^ crc[1::2]
        level += 1
    crc = _advance(crc, np.repeat(ends, pieces) - 1 - np.arange(len(crc)), level)
    crc = np.bitwise_xor.reduceat(crc, ends - pieces)
    start = _advance(np.full(len(sizes), 0xFFFFFFFF, np.uint32), sizes, 0)
    return crc ^ start ^ np.uint32(0xFFFFFFFF)


def masked(crc: np.ndarray) -> np.ndarray:
    """The stored form of a checksum: rotated and shifted, so that a checksum of checksums stays sound."""
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)
