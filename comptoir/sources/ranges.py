"""Range partitioning on an integer key, so update cost scales with the affected ranges.

Each range is a plain Parquet partition named after its lower bound. Unaffected ranges are neither
read nor written; their folders are carried over unchanged to the next release.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import groupby

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, from_json, get, lit, when

from comptoir.sources import storage
from comptoir.sources.scratch import stage
from comptoir.sources.warehouse import StagedWrite, Warehouse

# A table with n ranges targets n * RANGE_ROWS rows per range, so both the folder count and
# the cost of a small update grow only with the square root of the table size.
RANGE_ROWS = 8_192
SAMPLES_PER_RANGE = 20
FOLDERS_PER_RANGE = 8
_START, _LOWEST = "range_start", -(2**63)


class AffectedRanges:
    """The range partitions of ``table_name`` that cover any ``key`` value in ``keys_df``.

    ``rows`` holds their contents, or is empty with the schema of ``keys_df`` if the table does not
    exist yet. Unpartitioned rows from a load or an append are always included, and the next write
    assigns them to ranges.
    """

    def __init__(
        self, warehouse: Warehouse, table_name: str, key: str, keys_df: DataFrame
    ) -> None:
        self._warehouse = warehouse
        self._name = table_name
        self._key = key
        starts = {
            folder: _parse_range_start(folder) for folder in warehouse.parts(table_name)
        }
        unpartitioned = [folder for folder, start in starts.items() if start is None]
        self._starts = sorted({_LOWEST, *starts.values()} - {None})
        if len(unpartitioned) == len(starts):
            self.rows = warehouse.table_or_empty(table_name, keys_df.schema)
            self._untouched, self._needs_rewrite = [], True
            return
        keys = keys_df.select(key).union(
            warehouse.read(table_name, unpartitioned).select(key)
        )
        starts_df = keys.select(_find_range_start(key, self._starts)).distinct()
        affected_starts = {start for (start,) in starts_df.collect()} | {None}
        self.rows = warehouse.read(
            table_name, [part for part in starts if starts[part] in affected_starts]
        )
        self._untouched = [
            part for part in starts if starts[part] not in affected_starts
        ]
        folder_counts = Counter(starts.values())
        self._needs_rewrite = bool(unpartitioned) or any(
            folder_counts[s] >= FOLDERS_PER_RANGE for s in affected_starts
        )

    def other_rows(self) -> DataFrame:
        """Return the rows in the unaffected ranges."""
        if not self._untouched:
            return self.rows.limit(0)
        return self._warehouse.read(self._name, self._untouched)

    def estimated_rows(self) -> int:
        """Estimate the row count of the affected ranges from a sample."""
        return round(self._stored_sample.count() / self._sampled_fraction)

    def replaced_by(
        self, rows: DataFrame, added: DataFrame | None = None
    ) -> StagedWrite:
        """Stage the table with the affected ranges replaced by ``rows``, splitting large ranges.

        If ``added`` (the rows with new keys) is given, ``rows`` is not scanned for split points:
        the sample used by :meth:`estimated_rows` represents the existing keys.
        """
        if added is None:
            sample = self._sample(rows)
        else:
            sample = self._stored_sample.union(self._sample(added))
        return self._write(
            rows, sorted({*self._starts, *self._splits(sample)}), self._untouched
        )

    def extended_by(
        self,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> StagedWrite:
        """Stage the table with ``rows`` appended, applying ``compact`` to fragmented ranges."""
        if self._needs_rewrite:
            return self.replaced_by(compact(self.rows.unionByName(rows)))
        return self._write(rows, self._starts, self._warehouse.parts(self._name))

    @property
    def _sampled_fraction(self) -> float:
        return min(SAMPLES_PER_RANGE / (RANGE_ROWS * len(self._starts)), 1.0)

    def _sample(self, rows: DataFrame) -> DataFrame:
        return rows.select(self._key).sample(self._sampled_fraction, seed=0)

    @cached_property
    def _stored_sample(self) -> DataFrame:
        return stage(self._sample(self.rows))

    def _splits(self, sample: DataFrame) -> list[int]:
        """Estimate the row count from ``sample``, then downsample it to choose split points."""
        min_size = RANGE_ROWS * len(self._starts)
        fraction = self._sampled_fraction
        sample = sample.persist(StorageLevel.DISK_ONLY)
        try:
            estimated_count = round(sample.count() / fraction)
            target_size = max(min_size, math.isqrt(RANGE_ROWS * estimated_count))
            if estimated_count < 2 * target_size:
                return []
            downsampled = sample.sample(
                min(SAMPLES_PER_RANGE / target_size / fraction, 1.0), seed=1
            )
            keys = sorted(key for (key,) in downsampled.collect())
        finally:
            sample.unpersist()
        keys_by_range = groupby(keys, lambda key: bisect_right(self._starts, key))
        step = min(SAMPLES_PER_RANGE, target_size)
        return [
            split
            for _, range_keys in keys_by_range
            for split in list(range_keys)[step:-step:step]
        ]

    def _write(
        self, rows: DataFrame, starts: Sequence[int], retained_parts: Sequence[str]
    ) -> StagedWrite:
        folder = self._warehouse.new_folder(self._name)
        path = f"{self._warehouse.root}/{folder}"
        partitioned = rows.withColumn(
            _START, _find_range_start(self._key, starts)
        ).hint("rebalance", _START)
        partitioned.sortWithinPartitions(_START, self._key).write.partitionBy(
            _START
        ).parquet(path)
        written = [
            f"{folder}/{name}" for name in storage.list_folder(rows.sparkSession, path)
        ]
        return StagedWrite(
            [
                *retained_parts,
                *(part for part in written if _parse_range_start(part) is not None),
            ],
            rows,
        )


def _parse_range_start(folder: str) -> int | None:
    _, is_range, start = folder.rpartition(f"/{_START}=")
    return int(start) if is_range else None


def _find_range_start(key: str, starts: Sequence[int]) -> Column:
    """Binary search the ascending ``starts`` for the largest value not exceeding ``key``."""
    starts_array = from_json(lit(str(list(starts))), "array<bigint>")
    steps = lit([2**power for power in reversed(range(len(starts).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(starts_array, index + step) <= col(key), index + step
        ).otherwise(index)

    return get(starts_array, aggregate(steps, lit(0), advance))
