"""A Bloom filter of 64-bit hashes, built with Spark and small enough to ship with every task."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Capped at 32 MiB. A fuller filter gives more false positives, but never false negatives.
MAX_WORDS, WORDS_PER_HASH = 2**22, 4
# Each hash sets three bits in one word, selected by its 6-bit fields at these offsets.
_BIT_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "BloomFilter":
        n_words = min(2 ** (WORDS_PER_HASH * rows.count()).bit_length(), MAX_WORDS)
        mask = " | ".join(
            f"shiftleft(1L, int({column} >> {shift} & 63))" for shift in _BIT_SHIFTS
        )
        words_df = rows.groupBy(expr(f"{column} & {n_words - 1}")).agg(
            expr(f"bit_or({mask})")
        )
        indices, values = words_df.toArrow().columns
        words = np.zeros(n_words, np.int64)
        words[indices.to_numpy()] = values.to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that the filter might contain."""
        words = self.words[hashes & len(self.words) - 1]
        candidates = np.flatnonzero(words)
        for shift in _BIT_SHIFTS:
            candidates = candidates[
                words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates
