"""A memory-mappable n-gram trie with Elias-Fano encoded levels (Pibiri and Venturini, 2017).

N-grams are inserted in reverse word order, so one traversal finds the longest known context.
A word's id is its index in the top level. In lower levels, each node's id is offset by the last
value before its sibling group; this makes the level monotonic, so a child can be found by a
successor search relative to its context. Child pointers are already monotonic.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from comptoir.llm.batches import distinct
from comptoir.llm.elias_fano import EliasFano, PackedInts

# Log10 probabilities are quantized to integer multiples of this step.
QUANTIZATION_STEP = 2**-7


class TrieLevel(NamedTuple):
    pointers: EliasFano
    words: EliasFano
    quanta: PackedInts

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or -1 if there is none."""
        unique_keys, inverse = np.unique(parents << 32 | words, return_inverse=True)
        contexts, context_idx = np.unique(unique_keys >> 32, return_inverse=True)
        start = self.pointers.at(contexts)
        end = self.pointers.at(contexts + 1)
        base = np.zeros_like(start)
        base[start > 0] = self.words.at(start[start > 0] - 1)
        nodes, is_match = self.words.successor(
            base[context_idx] + (unique_keys & 2**32 - 1) + 1
        )
        return np.where(is_match & (nodes < end[context_idx]), nodes, -1)[inverse]


@dataclass(frozen=True)
class Trie:
    """Sorted unigram ``keys`` with their ``counts`` and ``quanta``, plus higher-order ``levels``.

    Quanta are quantized log10 probabilities. Levels subtract ``floor`` to keep them non-negative.
    """

    keys: np.ndarray
    counts: np.ndarray
    quanta: np.ndarray
    floor: int
    levels: list[TrieLevel]

    @classmethod
    def build(
        cls, counts: np.ndarray, orders: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> "Trie":
        """Build a trie from each order's n-grams (rows of keys, last word first) and log10 values.

        ``counts`` holds the unigram counts. The unigrams must cover the whole vocabulary, and each
        n-gram's suffix (all but its earliest word) must exist in the previous order.
        """
        quanta = [
            np.rint(values / QUANTIZATION_STEP).astype(np.int16) for _, values in orders
        ]
        keys, key_idx = np.unique(orders[0][0], return_index=True)
        floor = min(int(order_quanta.min(initial=0)) for order_quanta in quanta)
        trie = cls(keys, counts[key_idx], quanta[0][key_idx], floor, [])
        parent_count = len(keys)
        for (ngrams, _), values in zip(orders[1:], quanta[1:]):
            parents, *middle_words, words = map(trie.numbers, ngrams.T)
            for level, level_words in zip(trie.levels, middle_words):
                parents = level.children(parents, level_words)
            order = np.argsort(parents << 32 | words)
            parents, words, values = (
                parents[order],
                words[order] + 1,
                values[order] - floor,
            )
            gaps = np.where(
                np.diff(parents, prepend=-1), words, np.diff(words, prepend=0)
            )
            pointers = EliasFano.of(parents.searchsorted(np.arange(parent_count + 1)))
            packed = PackedInts.of(values, int(values.max(initial=0)).bit_length())
            trie.levels.append(
                TrieLevel(pointers, EliasFano.of(np.cumsum(gaps)), packed)
            )
            parent_count = len(ngrams)
        return trie

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        return find_sorted_indices(self.keys, keys)

    def longest_match(
        self, ngrams: np.ndarray, oov_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's last-word count and its longest stored suffix's quantized score."""
        counts = np.zeros(len(ngrams), np.int64)
        quanta = np.full(len(ngrams), round(oov_score / QUANTIZATION_STEP))
        nodes = self.numbers(ngrams[:, 0])
        rows = np.flatnonzero(nodes >= 0)
        nodes = nodes[rows]
        counts[rows], quanta[rows] = self.counts[nodes], self.quanta[nodes]
        for depth, level in enumerate(self.levels, 1):
            words = self.numbers(ngrams[rows, depth])
            rows = rows[words >= 0]
            nodes = level.children(nodes[words >= 0], words[words >= 0])
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            quanta[rows] = level.quanta.at(nodes) + self.floor
        return counts, quanta

    def save(self, uri: str) -> None:
        arrays = {
            name: getattr(self, name) for name in ("keys", "counts", "quanta", "floor")
        }
        for depth, level in enumerate(self.levels):
            for field, sequence in level._asdict().items():
                arrays |= {
                    f"{depth}.{field}.{name}": v
                    for name, v in sequence._asdict().items()
                }
        save_arrays(uri, arrays | {"depth": len(self.levels)})

    @classmethod
    def open(cls, uri: str) -> "Trie":
        arrays = open_arrays(uri)

        def load_sequence(sequence_type: type, prefix: str) -> tuple:
            return sequence_type(
                *(arrays[f"{prefix}.{name}"] for name in sequence_type._fields)
            )

        levels = [
            TrieLevel(
                load_sequence(EliasFano, f"{depth}.pointers"),
                load_sequence(EliasFano, f"{depth}.words"),
                load_sequence(PackedInts, f"{depth}.quanta"),
            )
            for depth in range(arrays["depth"])
        ]
        return cls(
            arrays["keys"], arrays["counts"], arrays["quanta"], arrays["floor"], levels
        )


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in an ascending array, or -1 if it is missing."""
    uniques, inverse = distinct(values)
    order = np.argsort(uniques)
    indices = np.full(len(uniques), -1)
    left, right = (
        sorted_keys.searchsorted(uniques[order], side) for side in ("left", "right")
    )
    indices[order] = np.where(left < right, left, -1)
    return indices[inverse]


def save_arrays(uri: str, arrays: Mapping[str, np.ndarray | int | float]) -> None:
    """Write an Arrow file atomically so that task retries are safe."""
    filesystem, path = _resolve_filesystem(uri)
    row = pa.record_batch({name: pa.array([value]) for name, value in arrays.items()})
    tmp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
        sink, row.schema
    ) as writer:
        writer.write(row)
    filesystem.move(tmp_path, path)


def open_arrays(uri: str) -> dict[str, np.ndarray | int | float]:
    """Load saved arrays, memory-mapping local files and reading remote ones into memory."""
    filesystem, path = _resolve_filesystem(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        row = pa.ipc.open_file(source).get_batch(0)
    return {
        name: (
            column.values.to_numpy()
            if pa.types.is_list(column.type)
            else column[0].as_py()
        )
        for name, column in zip(row.schema.names, row.columns)
    }


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
