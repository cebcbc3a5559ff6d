"""Arrow and NumPy helpers for tasks that process text in slices to bound memory usage."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2**20
# Odd constants with well-mixed bits: the golden ratio's fraction and SplitMix64's first multiplier.
GOLDEN = np.uint64(0x9E3779B97F4A7C15).view(np.int64)
SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def slices_by_size(sizes: np.ndarray, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``max_bytes`` by at most one element."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices whose text size exceeds ``max_bytes`` by at most one row."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` by the byte size of ``column``, using :func:`text_slices`."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch[column], max_bytes)
    )


def map_texts(
    function: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``function`` to ``text`` in an Arrow UDF. It must return one value per input text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(texts[rows]) for rows in text_slices(texts)])

    return arrow_udf(apply, result_type)(text.cast("string"))


def to_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values`` into unsorted distinct values and inverse indices."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def hash_pairs(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of 64-bit integers."""
    mixed = (a * GOLDEN + b).view(np.uint64)
    mixed ^= mixed >> 31
    mixed *= SCRAMBLE
    mixed ^= mixed >> 32
    return mixed.view(np.int64)
