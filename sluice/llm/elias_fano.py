"""Rising sequences of whole numbers in few bits (Elias-Fano), searched in bulk.

A value is split in two.  The lower bits are packed side by side.  The upper
part is written in unary: for each value a one, and a zero wherever the upper
part grows by one.  A search finds the two zeros around its upper part and then
halves the range of lower parts between them.  All arrays may be memory-mapped.
"""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)
PACKED = 1 << 18  # values packed at once; a multiple of 8, so that each part ends with a whole byte


class EliasFano:
    """A strictly rising sequence.  ``arrays`` are all it consists of."""

    def __init__(self, low_bits: int, low: np.ndarray, high: np.ndarray, zeros: np.ndarray):
        self.arrays = (low, high, zeros)
        self.bits, self.high, self.zeros = low_bits, high, zeros
        # Eight bytes from any byte on, as one number.
        self.low = np.ndarray((len(low) - 7,), "<u8", low, strides=(1,))

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        bits = min(56, max(0, (top // max(n, 1)).bit_length() - 1))
        low = []
        for part in np.split(values, range(PACKED, n, PACKED)):
            planes = np.empty((len(part), bits), bool)
            for bit in range(bits):
                planes[:, bit] = (part >> np.uint64(bit)) & ONE
            low.append(np.packbits(planes.ravel(), bitorder="little"))
        low = np.concatenate([*low, np.zeros(8, np.uint8)])
        upper = (values >> np.uint64(bits)).astype(np.int64)
        ones = np.zeros(-(-(n + (top >> bits) + 2) // 64) * 64, bool)
        ones[upper + np.arange(n)] = True
        high = np.packbits(ones, bitorder="little").view("<u8")
        zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(high).astype(np.int64))]).astype("<u4")
        return cls(bits, low, high, zeros)

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """The place of the k-th zero, from 0."""
        word = np.searchsorted(self.zeros, k.astype(np.uint32), "right") - 1
        rest = k - self.zeros[word]
        left, place = ~self.high[word], np.zeros(len(k), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            inside = np.bitwise_count(left & np.uint64((1 << width) - 1))
            beyond = rest >= inside
            rest = np.where(beyond, rest - inside, rest)
            left = np.where(beyond, left >> np.uint64(width), left)
            place += beyond * width
        return word * 64 + place

    def find(self, values: np.ndarray) -> np.ndarray:
        """The index of each value in the sequence, or -1."""
        found = np.full(len(values), -1, np.int64)
        upper = values >> self.bits
        asked = np.flatnonzero((values >= 0) & (upper < int(self.zeros[-1])))
        upper = upper[asked]
        # Values with this upper part: between the zero before it and the next.
        start = np.where(upper > 0, self._zero(np.maximum(upper - 1, 0)) + 1, 0) - upper
        end = self._zero(upper) - upper
        mask = np.uint64((1 << self.bits) - 1)
        low = values[asked].astype(np.uint64) & mask
        while True:
            more = start < end
            asked, start, end, low = asked[more], start[more], end[more], low[more]
            if not len(asked):
                return found
            middle = (start + end) >> 1
            at = middle * self.bits
            own = (self.low[at >> 3] >> (at & 7).astype(np.uint64)) & mask
            found[asked[own == low]] = middle[own == low]
            start, end = np.where(own < low, middle + 1, start), np.where(own > low, middle, np.where(own < low, end, start))
