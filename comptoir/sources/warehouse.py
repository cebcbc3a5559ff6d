"""A directory of Parquet tables with atomic multi-table commits.

Parquet has no transactions, so data files are never overwritten. Each write goes to a new folder,
and a small release manifest, written last, lists the folders that make up each table. If a job
fails partway through, the previous release remains current.
"""

import copy
import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from comptoir.session import run_concurrently
from comptoir.sources import storage

RELEASES_FOLDER = "_releases"


class MissingTableError(KeyError):
    """Raised when an input table does not exist."""

    def __str__(self) -> str:
        name, location = self.args
        return f"Table '{name}' is missing from {location}; load it before running this job"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write: the staged ``rows`` and the ``folders`` to publish for them."""

    folders: Sequence[str]
    rows: DataFrame


class Warehouse(Mapping[str, DataFrame]):
    """A snapshot of the tables under ``root``, as of the release current when it was opened.

    Tables never published here fall back to ``base``, so a job can write its changes without
    modifying read-only inputs. Only one writer is supported at a time: publishing fails if
    another writer has committed a release since this instance's snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Mapping[str, DataFrame] | None = None,
        release: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.base = {} if base is None else base
        self.release = self._latest_release() if release is None else release
        self._tables: dict[str, dict] = {}
        self._scans: dict[str, DataFrame] = {}
        self.notes: dict[str, Any] = {}
        self._holding_back = False
        if self.release:
            manifest = json.loads(
                storage.read_text(spark, self._release_path(self.release))
            )
            self._tables = manifest["tables"]
            self.notes = manifest["notes"]

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._tables:
            if name not in self._scans:
                self._scans[name] = self.read(name, self.parts(name))
            return self._scans[name]
        if name in self.base:
            return self.base[name]
        raise MissingTableError(name, self.root)

    def __contains__(self, name: object) -> bool:
        return name in self._tables or name in self.base

    def __iter__(self) -> Iterator[str]:
        return iter(dict.fromkeys([*self._tables, *self.base]))

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def at(self, release: int) -> "Warehouse":
        """Return a snapshot of the warehouse as of an earlier release."""
        return Warehouse(self.spark, self.root, self.base, release)

    def note(self, key: str) -> Any:
        """Return a metadata value from this warehouse or its base warehouses, or None if unset."""
        if key in self.notes or not isinstance(self.base, Warehouse):
            return self.notes.get(key)
        return self.base.note(key)

    def is_published(self, name: str) -> bool:
        """Return whether a table comes from this warehouse rather than from ``base``."""
        return name in self._tables

    def parts(self, name: str) -> list[str]:
        """Return a table's folders relative to the root, or an empty list if not published here."""
        return list(self._tables[name]["folders"]) if name in self._tables else []

    def folders(self, name: str) -> list[str]:
        """Return the full paths of a published table's current folders."""
        return [f"{self.root}/{part}" for part in self.parts(name)]

    def read(self, name: str, parts: Sequence[str]) -> DataFrame:
        """Read the given :meth:`parts` of a published table."""
        schema = StructType.fromJson(self._tables[name]["schema"])
        if not parts:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{part}" for part in parts)
        )

    def table_or_empty(self, name: str, schema: StructType) -> DataFrame:
        return self[name] if name in self else empty_table(self.spark, schema)

    def draft(self, name: str, df: DataFrame) -> StagedWrite:
        """Stage a DataFrame so it can be audited and then published without a second write."""
        folder = self.new_folder(name)
        path = f"{self.root}/{folder}"
        df.write.parquet(path)
        return StagedWrite([folder], self.spark.read.schema(df.schema).parquet(path))

    def new_folder(self, name: str) -> str:
        """Return a unique folder path, relative to the root, for the next release of ``name``."""
        return storage.unique_path(name, f"{self.release + 1:08d}")

    def publish(
        self,
        replace: Mapping[str, DataFrame | StagedWrite] | None = None,
        append: Mapping[str, DataFrame | StagedWrite] | None = None,
        reset: Mapping[str, StructType] | None = None,
        drop: Collection[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit one release that drops, truncates, replaces and appends to tables, in that order.

        A table in ``reset`` takes the schema given there; any other columns are not read.
        ``notes`` holds small JSON metadata, such as job progress, that must be committed
        atomically with the tables. Existing entries are preserved unless overwritten.
        """
        replace, append, reset = replace or {}, append or {}, reset or {}
        unpublished = [
            name for name in append if name not in {**self._tables, **reset, **replace}
        ]
        schemas = {name: _get_schema(append[name]) for name in unpublished}
        schemas |= {name: _get_schema(data) for name, data in replace.items()} | dict(
            reset
        )
        tables = {
            name: copy.deepcopy(t)
            for name, t in self._tables.items()
            if name not in drop
        }
        tables |= {
            name: {"schema": s.jsonValue(), "folders": []}
            for name, s in schemas.items()
        }

        base_copies = [
            (name, self.base[name]) for name in unpublished if name in self.base
        ]
        writes = [*replace.items(), *base_copies, *append.items()]
        for name, data in writes:
            _require_columns(
                name, _get_schema(data), StructType.fromJson(tables[name]["schema"])
            )
        for name, folders in run_concurrently(
            self.spark, lambda write: self._written(*write), writes
        ):
            tables[name]["folders"] += folders

        notes = {**self.notes, **(notes or {})}
        if not self._holding_back:
            manifest = json.dumps({"tables": tables, "notes": notes})
            storage.create_text_file_atomically(
                self.spark, self._release_path(self.release + 1), manifest
            )
            self.release += 1
        unchanged = [
            name for name in self._scans if tables.get(name) == self._tables[name]
        ]
        self._scans = {name: self._scans[name] for name in unchanged}
        self._tables, self.notes = tables, notes

    @contextmanager
    def one_release(self) -> Iterator[None]:
        """Commit everything published in the block as one release, rolling back on error."""
        previous_state, self._holding_back = (self._tables, self.notes), True
        try:
            yield
            self._holding_back = False
            self.publish()
        except BaseException:
            (self._tables, self.notes), self._scans, self._holding_back = (
                previous_state,
                {},
                False,
            )
            raise

    def _written(
        self, name: str, data: DataFrame | StagedWrite
    ) -> tuple[str, Sequence[str]]:
        return (
            name,
            (data if isinstance(data, StagedWrite) else self.draft(name, data)).folders,
        )

    def _latest_release(self) -> int:
        names = storage.list_folder(self.spark, f"{self.root}/{RELEASES_FOLDER}")
        releases = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        return max(releases, default=0)

    def _release_path(self, release: int) -> str:
        return f"{self.root}/{RELEASES_FOLDER}/{release:08d}.json"


def _get_schema(data: DataFrame | StagedWrite) -> StructType:
    return data.rows.schema if isinstance(data, StagedWrite) else data.schema


def _require_columns(name: str, actual: StructType, expected: StructType) -> None:
    actual_fields = {field.simpleString() for field in actual}
    if not all(field.simpleString() in actual_fields for field in expected):
        raise ValueError(
            f"Table '{name}' is {expected.simpleString()}, the new rows are {actual.simpleString()}"
        )
