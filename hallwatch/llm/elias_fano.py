"""Elias-Fano coding: stores n sorted integers up to u in about 2 + log2(u / n) bits each, with random access."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_HEADER_FORMAT = "<IIB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_BLOCK_BYTES = 64
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Entry [byte, k] is the position of the byte's k-th set bit.
_SELECT_IN_BYTE = np.argsort(1 - _BYTE_TO_BITS, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence: value i packs its `low_width` low bits in `lows` and sets bit i + (its high bits) of `highs`.

    `ranks` counts the set bits before each 512-bit block of `highs`, so that `select` needs no full scan.
    """

    count: int
    low_width: int
    ranks: np.ndarray
    highs: np.ndarray
    lows: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode unsigned 64-bit integers sorted in ascending order; duplicates are allowed."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the numbers must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        low_bits = np.empty((count, low_width), np.uint8)
        for bit in range(low_width):
            low_bits[:, bit] = values >> bit & 1
        block_count = (count + (max_value >> low_width)) // (8 * _BLOCK_BYTES) + 1
        high_bits = np.zeros((block_count, 8 * _BLOCK_BYTES), np.uint8)
        high_bits.flat[(values >> low_width).astype(np.int64) + np.arange(count)] = 1
        popcounts = high_bits.sum(axis=1)
        highs, lows = (
            np.packbits(bits, bitorder="little") for bits in (high_bits, low_bits)
        )
        return cls(
            count,
            low_width,
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
            highs,
            lows,
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"there are only {self.count} numbers")
        rows = np.arange(len(indices))
        block = np.searchsorted(self.ranks, indices, "right") - 1
        block_bytes = self.highs.reshape(-1, _BLOCK_BYTES)[block]
        popcounts = np.bitwise_count(block_bytes)
        byte_ranks = np.cumsum(popcounts, axis=1, dtype=np.int16) - popcounts
        rank_in_block = indices - self.ranks[block]
        byte = (byte_ranks <= rank_in_block[:, None]).sum(axis=1) - 1
        bit = _SELECT_IN_BYTE[
            block_bytes[rows, byte], rank_in_block - byte_ranks[rows, byte]
        ]
        values = (8 * (block * _BLOCK_BYTES + byte) + bit - indices).astype(
            np.uint64
        ) << self.low_width
        for low_bit in range(self.low_width):
            bit_offset = indices * self.low_width + low_bit
            values |= (self.lows[bit_offset >> 3] >> (bit_offset & 7) & 1).astype(
                np.uint64
            ) << low_bit
        return values

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT, self.count, len(self.ranks), self.low_width
        )
        return (
            header + self.ranks.tobytes() + self.highs.tobytes() + self.lows.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, block_count, low_width = struct.unpack_from(_HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8, offset=_HEADER_BYTES)
        ranks, highs, lows = np.split(
            body, [4 * block_count, (4 + _BLOCK_BYTES) * block_count]
        )
        return cls(count, low_width, ranks.view("<u4"), highs, lows)
