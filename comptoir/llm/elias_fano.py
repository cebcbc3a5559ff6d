"""Compressed integer sequences that support vectorised lookups without decompression."""

from typing import NamedTuple

import numpy as np


class PackedInts(NamedTuple):
    """Bit-packed non-negative integers of ``width`` bits each (at most 56)."""

    width: int
    data: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> "PackedInts":
        """Pack the low ``width`` bits of each value."""
        value_bytes = (
            values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, : width // 8 + 1]
        )
        bits = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :width]
        return cls(width, np.pad(np.packbits(bits, bitorder="little"), (0, 8)))

    def at(self, index: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        bit_offset = index * self.width
        return (
            unaligned_words[bit_offset >> 3] >> (bit_offset & 7) & (1 << self.width) - 1
        )


class EliasFano(NamedTuple):
    """A non-decreasing sequence encoded in about 2 + log2(max / n) bits per value (Vigna, 2013).

    The low bits are packed. Value ``i`` with high bits ``h`` sets bit ``h + i`` of ``upper``.
    ``ones`` and ``zeros`` hold cumulative bit counts before each of its words, for select queries.
    """

    low_width: int
    low_data: np.ndarray
    upper: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        max_value = int(values.max(initial=0))
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        bits = np.zeros(((max_value >> width) + len(values) + 1) // 64 * 64 + 64, bool)
        bits[(values >> width) + np.arange(len(values))] = True
        upper = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.r_[0, np.cumsum(np.bitwise_count(upper), dtype=np.int64)]
        zeros = 64 * np.arange(len(ones)) - ones
        return cls(
            *PackedInts.of(values, width), upper, ones.astype("u4"), zeros.astype("u4")
        )

    def at(self, index: np.ndarray) -> np.ndarray:
        high = self._select(index, of_ones=True) - index
        return high << self.low_width | PackedInts(self.low_width, self.low_data).at(
            index
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        lows = PackedInts(self.low_width, self.low_data)
        high = np.minimum(targets >> self.low_width, int(self.zeros[-1]) - 1)
        low = targets & (1 << self.low_width) - 1
        # Values with the same high bits lie between two consecutive zeros.
        start = self._select(np.maximum(high - 1, 0), of_ones=False) - high + 1
        index = np.where(high > 0, start, 0)
        end = self._select(high, of_ones=False) - high
        limit = end.copy()
        active = np.flatnonzero(index < end)
        while len(active):
            middle = (index[active] + limit[active]) >> 1
            below = lows.at(middle) < low[active]
            index[active[below]], limit[active[~below]] = (
                middle[below] + 1,
                middle[~below],
            )
            active = active[index[active] < limit[active]]
        return index, (index < end) & (lows.at(index) == low)

    def _select(self, ranks: np.ndarray, of_ones: bool) -> np.ndarray:
        """Return the positions in ``upper`` of the ones or zeros at the given zero-based ranks."""
        cum_counts = self.ones if of_ones else self.zeros
        ranks = ranks.astype("u4")
        index = cum_counts.searchsorted(ranks, "right") - 1
        word = self.upper[index] if of_ones else ~self.upper[index]
        rank = (ranks - cum_counts[index]).astype("u1")
        shift = np.zeros(len(ranks), "u1")
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(word >> shift & (1 << half_width) - 1)
            in_upper_half = (rank >= lower_popcount).view("u1")
            rank -= in_upper_half * lower_popcount
            shift += in_upper_half * half_width
        return 64 * index + shift
