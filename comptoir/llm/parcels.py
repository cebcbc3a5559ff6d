"""Shuffle billions of small integer rows as compressed blobs, one per slice and shard.

As individual Spark rows, n-grams would take several times the space of their source text.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 8 * 2**20
# Unsigned values below this take three bytes. Others are replaced by it and appended in full.
_ESCAPE = 2**24 - 1


def pack(fields: np.ndarray) -> bytes:
    """Byte-shuffle and compress a matrix of 64-bit integers with one row per field."""
    values = fields.ravel()
    clamped = np.minimum(values.view(np.uint64), _ESCAPE).astype("<u4")
    byte_planes = clamped.view(np.uint8).reshape(-1, 4).T[:3]
    body = byte_planes.tobytes() + values[clamped == _ESCAPE].tobytes()
    return np.array([*fields.shape, len(body)], "<u4").tobytes() + pa.compress(
        body, "zstd", True
    )


def unpack(blob: bytes) -> np.ndarray:
    num_fields, num_records, body_size = np.frombuffer(blob, "<u4", 3).tolist()
    body = np.frombuffer(pa.decompress(blob[12:], body_size, "zstd"), np.uint8)
    low, middle, high = (
        body[: 3 * num_records * num_fields].reshape(3, -1).astype(np.uint32)
    )
    values = (low | middle << 8 | high << 16).astype(np.int64)
    values[values == _ESCAPE] = body[3 * num_records * num_fields :].view(np.int64)
    return values.reshape(num_fields, num_records)


def group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct shard with its row indices in ascending order."""
    sorted_keys = np.sort(shards << 32 | np.arange(len(shards)))
    starts = np.flatnonzero(np.diff(sorted_keys >> 32, prepend=-1))
    return zip(
        (sorted_keys[starts] >> 32).tolist(),
        np.split(sorted_keys & 2**32 - 1, starts[1:]),
    )


def deliveries(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator[dict]]]:
    """Group a partition that is already sorted by ``key_col`` into (key, row iterator) pairs."""
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    return groupby(rows, lambda row: row[key_col])


def unpack_in_chunks(rows: Iterator[dict], *columns: str) -> Iterator[list[np.ndarray]]:
    """Unpack consecutive rows into chunks of about ``CHUNK_BYTES``, concatenated per column.

    Chunks are measured after decompression. Compressed sizes would not bound memory use, because
    the blobs of a heavily repeated n-gram are tiny.
    """
    buffer, buffered_bytes = [], 0

    def flush() -> list[np.ndarray]:
        chunk = [np.hstack(column_arrays) for column_arrays in zip(*buffer)]
        buffer.clear()
        return chunk

    for row in rows:
        buffer.append([unpack(row[column]) for column in columns])
        buffered_bytes += sum(fields.nbytes for fields in buffer[-1])
        if buffered_bytes >= CHUNK_BYTES:
            yield flush()
            buffered_bytes = 0
    if buffer:
        yield flush()
