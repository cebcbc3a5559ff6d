"""Open a job's input tables and output warehouse."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from comptoir.model import TABLES
from comptoir.sources import scratch, storage
from comptoir.sources.warehouse import RELEASES_FOLDER, MissingTableError, Warehouse

Tables = Mapping[str, DataFrame]


class TableFolder(Tables):
    """A folder with one ``<table>.parquet`` per table, read with the declared schema.

    A table's files are listed once, on first access.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._scans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._scans:
            if name not in self:
                raise MissingTableError(name, self.folder)
            reader = self.spark.read.schema(TABLES[name].schema)
            self._scans[name] = reader.parquet(f"{self.folder}/{name}.parquet")
        return self._scans[name]

    def __contains__(self, name: object) -> bool:
        return name in TABLES and storage.exists(
            self.spark, f"{self.folder}/{name}.parquet"
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in TABLES if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open ``data_dir`` as a published warehouse or as a folder of plain Parquet tables."""
    parquet_tables = TableFolder(spark, str(data_dir))
    if storage.exists(spark, f"{parquet_tables.folder}/{RELEASES_FOLDER}"):
        return Warehouse(spark, parquet_tables.folder, base=parquet_tables)
    return parquet_tables


def open_warehouse(spark: SparkSession, data_dir: str, output: str | None) -> Warehouse:
    """Open a warehouse over the ``data_dir`` tables that writes to ``output`` or a new folder."""
    root = output or scratch.new_folder(spark, "warehouse")
    return Warehouse(spark, root, base=open_tables(spark, data_dir))


def require_tables(tables: Tables, names: Iterable[str]) -> None:
    """Fail fast if a required input table is missing."""
    for name in names:
        if name not in tables:
            raise MissingTableError(name, "the input tables")
