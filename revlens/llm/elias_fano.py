"""Elias-Fano coding of ascending integers.

n values up to u take about 2 + log2(u/n) bits each: the low bits are packed
side by side, the high bits are written in unary in a bit vector, in which
the i-th one stands at ``high_i + i``.  Positions of every 256th one are kept,
so that a single value is read without decoding the others.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QQBII")
_SAMPLE = 256
_ONES = np.array([bin(b).count("1") for b in range(256)], dtype=np.uint8)


def encode(values: np.ndarray) -> bytes:
    """Bytes holding ``values``, which must be ascending and not negative."""
    values = np.asarray(values, dtype=np.uint64)
    n = len(values)
    if n == 0:
        return _HEAD.pack(0, 0, 0, 0, 0)
    top = int(values[-1])
    low_bits = max(0, (top // n).bit_length() - 1)
    low = values & np.uint64((1 << low_bits) - 1)
    shifts = np.arange(low_bits, dtype=np.uint64)
    low_bytes = np.packbits(((low[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little").tobytes()
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    bits = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
    bits[ones] = 1
    high_bytes = np.packbits(bits, bitorder="little").tobytes()
    samples = ones[::_SAMPLE].astype("<u8").tobytes()
    return _HEAD.pack(n, top, low_bits, len(low_bytes), len(high_bytes)) + low_bytes + high_bytes + samples


class EliasFano:
    """Reads what :func:`encode` wrote, one value or all of them."""

    def __init__(self, data: bytes):
        self.n, self.top, self.low_bits, n_low, n_high = _HEAD.unpack_from(data)
        at = _HEAD.size
        self._low = np.frombuffer(data, np.uint8, n_low, at)
        self._high = np.frombuffer(data, np.uint8, n_high, at + n_low)
        self._samples = np.frombuffer(data, "<u8", -(-self.n // _SAMPLE), at + n_low + n_high)

    def __len__(self) -> int:
        return self.n

    def _low_part(self, i: int) -> int:
        first, last = i * self.low_bits, (i + 1) * self.low_bits
        chunk = int.from_bytes(self._low[first // 8 : -(-last // 8)].tobytes(), "little")
        return (chunk >> (first % 8)) & ((1 << self.low_bits) - 1)

    def select(self, i: int) -> int:
        """The i-th value."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(self._samples[i // _SAMPLE])
        left = i % _SAMPLE  # ones still to pass after the sampled one
        byte = at // 8
        word = int(self._high[byte]) >> (at % 8) << (at % 8)
        while (here := int(_ONES[word])) <= left:
            left -= here
            byte += 1
            word = int(self._high[byte])
        for _ in range(left):
            word &= word - 1
        position = byte * 8 + (word & -word).bit_length() - 1
        return ((position - i) << self.low_bits) | self._low_part(i)

    def to_array(self) -> np.ndarray:
        """All values, as unsigned 64-bit integers."""
        if self.n == 0:
            return np.zeros(0, np.uint64)
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self.n]
        high = (ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits)
        if not self.low_bits:
            return high
        bits = np.unpackbits(self._low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, -1)
        return high | (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(1, dtype=np.uint64)
