"""Tokenize a batch of texts into arrays with one entry per token."""

from collections.abc import Callable, Sequence
from string import whitespace

import numpy as np
import pyarrow as pa

from comptoir.llm.batches import GOLDEN, to_list_array, hash_pairs, ranges, to_utf8


class Words:
    """Words split on ASCII whitespace and any extra ``separators``, with A-Z lowercased.

    Word ``i`` belongs to text ``text[i]`` and has the 64-bit hash ``hashes[i]``; ``counts`` holds
    the number of words per text.
    """

    def __init__(self, texts: pa.Array, separators: bytes = b"") -> None:
        delimiters = whitespace.encode() + separators
        encoded = to_utf8(texts)
        table = bytes.maketrans(delimiters, b" " * len(delimiters)).lower()
        self._bytes = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(table), np.uint8
        )
        bounds = np.flatnonzero(np.diff(self._bytes != ord(" "))) + 1
        self._start = bounds[::2].copy()
        self._length = bounds[1::2] - bounds[::2]
        text_start = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        self.counts = np.diff(self._start.searchsorted(text_start))
        self.text = np.repeat(np.arange(len(texts)), self.counts)

        # A word's hash is the sum of the hashes of its 8-byte chunks.
        self.hashes = self._piece_hashes(self._start, self._length)
        long_words = np.flatnonzero(self._length > 8)
        n_extra = (self._length[long_words] - 1) // 8
        word = np.repeat(long_words, n_extra)
        offset = 8 * ranges(np.ones_like(long_words), n_extra)
        chunk_hashes = self._piece_hashes(
            self._start[word] + offset, self._length[word] - offset
        )
        np.add.at(self.hashes, word, chunk_hashes)

    def extents(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the byte length of each span from word ``first`` to word ``last``, inclusive."""
        return self._start[last] + self._length[last] - self._start[first]

    def spellings(self, indices: np.ndarray) -> pa.Array:
        lengths = self._length[indices]
        offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
        data = self._bytes[ranges(self._start[indices], lengths)]
        return pa.StringArray.from_buffers(
            len(indices), pa.py_buffer(offsets), pa.py_buffer(data)
        )

    def _piece_hashes(self, start: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(
            len(self._bytes) - 7, "<i8", self._bytes, strides=(1,)
        )
        chunks = sliding_windows[start] << 8 * np.maximum(8 - bytes_left, 0)
        return hash_pairs(hash_pairs(bytes_left, chunks), 0)


class Tokens:
    """Runs of characters of the same class; ``classify_char`` returns 0 or False for separators.

    ``start`` and ``end`` are code point offsets into the concatenated texts. Token ``i`` belongs
    to text ``text[i]`` and is its first token if ``first[i]``; ``counts`` holds the number of
    tokens per text.
    """

    def __init__(
        self, texts: Sequence[bytes], classify_char: Callable[[str], int]
    ) -> None:
        strings = [text.decode(errors="replace") for text in texts]
        joined = " " + " ".join(strings) + " "
        self.points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        self._alphabet = np.flatnonzero(np.bincount(self.points))
        self._text_start = np.cumsum([1, *(len(string) + 1 for string in strings)])

        kinds = self.table(classify_char, np.int8)[self.points]
        bounds = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
        self.start = bounds[kinds[bounds] != 0]
        self.end = bounds[kinds[bounds - 1] != 0]
        self.kind = kinds[self.start]
        self.counts = np.diff(self.start.searchsorted(self._text_start))
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.first = np.diff(self.text, prepend=-1) != 0

        # Prefix sums of a polynomial hash give the hash of any substring in constant time.
        lowercased = self.table(lambda character: ord(character.lower()[0]))[
            self.points
        ]
        self._powers = np.cumprod(np.full(len(self.points), GOLDEN))
        self._sums = np.cumsum(np.where(kinds, lowercased, ord(" ")) * self._powers)
        self._unscale = np.uint64(pow(int(GOLDEN), -len(self.points), 2**64)).view(
            np.int64
        )
        self.hashes = self.hash(self.start, self.end)

    def __len__(self) -> int:
        return len(self.start)

    def table(
        self, char_func: Callable[[str], int], dtype: type = np.int64
    ) -> np.ndarray:
        """Build a lookup table of ``char_func`` values, indexed by these texts' code points."""
        table = np.zeros(self._alphabet[-1] + 1, dtype)
        table[self._alphabet] = [
            char_func(chr(code_point)) for code_point in self._alphabet
        ]
        return table

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash the given substrings, lowercased and with separators treated as spaces."""
        range_sums = self._sums[end - 1] - self._sums[start - 1]
        return range_sums * self._powers[-start - 1] * self._unscale

    def offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets relative to its own text."""
        text_start = self._text_start[self.text]
        return self.start - text_start, self.end - text_start

    def runs(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last token index of each run of equal ``labels`` within a text."""
        first = np.flatnonzero(self.first | (labels != np.roll(labels, 1)))
        return first, np.r_[first, len(self)][1:] - 1

    def spans(
        self, first: np.ndarray, last: np.ndarray, **fields: pa.Array
    ) -> pa.ListArray:
        """Group the given runs by text, as structs of ``start``, ``end`` and ``fields``."""
        start, end = self.offsets()
        columns = [pa.array(start[first], pa.int32()), pa.array(end[last], pa.int32())]
        spans = pa.StructArray.from_arrays(
            [*columns, *fields.values()], ["start", "end", *fields]
        )
        return to_list_array(
            spans, np.bincount(self.text[first], minlength=len(self.counts))
        )
