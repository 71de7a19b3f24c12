"""Elias-Fano coding of rising integer sequences.

Each value is cut in two: its low bits are stored as they are, its high part in unary, as the
gaps between the ones of a bit vector. That takes about two bits a value more than the low
bits, and the i-th value is found from the position of the i-th one (select).
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QqBQ")
#: Every so many ones, the position of the one is kept in memory, so that select scans a short stretch.
SAMPLED = 512


class EliasFano:
    """A rising sequence of 64-bit integers, kept in its coded form."""

    def __init__(self, size: int, first: int, low_bits: int, high: np.ndarray, low: np.ndarray):
        self.size, self.first, self.low_bits, self.high, self.low = size, first, low_bits, high, low
        ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)
        #: Byte that holds each sampled one, and the ones before that byte.
        self.at = np.searchsorted(ones, np.arange(0, size, SAMPLED), side="right")
        self.before = np.concatenate([[0], ones])[self.at]

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Code int64 ``values``, which never fall."""
        size = len(values)
        first = int(values[0]) if size else 0
        gaps = values.astype(np.uint64) - np.uint64(first & (1 << 64) - 1)
        span = int(gaps[-1]) + 1 if size else 1
        low_bits = max(0, (span // max(size, 1)).bit_length() - 1)
        ones = (gaps >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)
        high = np.zeros(int(ones[-1]) + 1 if size else 0, np.uint8)
        high[ones] = 1
        low = (gaps[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        return cls(size, first, low_bits, np.packbits(high, bitorder="little"),
                   np.packbits(low.astype(np.uint8).ravel(), bitorder="little"))

    def to_bytes(self) -> bytes:
        head = HEADER.pack(self.size, self.first, self.low_bits, len(self.high))
        return head + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[EliasFano, int]:
        """The sequence at the start of ``data``, and the number of bytes it takes."""
        size, first, low_bits, n_high = HEADER.unpack_from(data)
        start, n_low = HEADER.size, (size * low_bits + 7) // 8
        high = np.frombuffer(data, np.uint8, n_high, start)
        low = np.frombuffer(data, np.uint8, n_low, start + n_high)
        return cls(size, first, low_bits, high, low), start + n_high + n_low

    def _join(self, ones: np.ndarray, index: np.ndarray) -> np.ndarray:
        """Values from the positions of their ones in the high part."""
        bits = index[:, None] * self.low_bits + np.arange(self.low_bits)
        low = (self.low[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1
        low = (low.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(1, dtype=np.uint64)
        gaps = ((ones - index).astype(np.uint64) << np.uint64(self.low_bits)) | low
        return (gaps + np.uint64(self.first & (1 << 64) - 1)).astype(np.int64)

    def select(self, i: int) -> int:
        """The i-th value, from 0, without decoding the others."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        byte, seen = int(self.at[i // SAMPLED]), int(self.before[i // SAMPLED])
        while seen + (n := int(self.high[byte]).bit_count()) <= i:
            byte, seen = byte + 1, seen + n
        one = np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little"))[i - seen]
        return int(self._join(np.array([byte * 8 + one]), np.array([i]))[0])

    def select_many(self, index: np.ndarray) -> np.ndarray:
        """The values at rising places; only the stretch of the high part from the first to the last is decoded."""
        if not len(index):
            return np.zeros(0, np.int64)
        if index[0] < 0 or index[-1] >= self.size:
            raise IndexError(index)
        first, behind = int(index[0]) // SAMPLED, int(index[-1]) // SAMPLED + 1
        start, end = int(self.at[first]), int(self.at[behind]) + 1 if behind < len(self.at) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[start:end], bitorder="little")) + start * 8
        return self._join(ones[index - self.before[first]], index)
