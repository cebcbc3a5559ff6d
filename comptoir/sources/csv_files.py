"""Read and write CSV tables: header row, UTF-8, ISO dates, doubled quotes, empty for null."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from comptoir.functions.fields import ends_inside_quotes
from comptoir.model import CSV_LINES, SOURCE_TABLES, LEGACY_TABLE_NAMES, Table
from comptoir.operators.constraints import cast_columns
from comptoir.operators.joins import join_lookup
from comptoir.operators.tables import union_all
from comptoir.sources import storage
from comptoir.sources.csv_blocks import read_multiline_records
from comptoir.sources.csv_lines import read_records
from comptoir.sources.scratch import stage
from comptoir.sources.warehouse import empty_table

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a folder that must not exist yet, with a header in every file."""
    df.write.csv(folder, emptyValue="", **_CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the table's typed columns, matched by exact header name, and add ``bad_columns``.

    Large files are read in parallel blocks, even with multiline records. Files in a folder should
    share one layout, or the read may fail; use :func:`ingest_csv_lines` for mixed layouts.
    """
    if not spark.read.text(path).filter(ends_inside_quotes(col("value"))).isEmpty():
        lines = read_multiline_records(spark, path).withColumn(
            "entity", lit(table.name)
        )
        return read_records(lines, table).select(*table.columns, "bad_columns")
    raw = spark.read.csv(path, enforceSchema=False, **_CSV_OPTIONS)
    aliases = {name: f"field{position}" for position, name in enumerate(raw.columns)}
    string_columns = [
        (
            col(aliases[name])
            if name in aliases
            else lit(table.defaults.get(name)).cast("string")
        )
        for name in table.columns
    ]
    return cast_columns(
        raw.toDF(*aliases.values()).select(*string_columns).toDF(*table.columns), table
    )


def find_inputs(spark: SparkSession, csv_dir: str) -> dict[str, str]:
    """Return the path of each input table found: ``<table>.csv`` or a ``<table>`` folder."""
    entries = set(storage.list_folder(spark, csv_dir))
    paths = {}
    for table in SOURCE_TABLES:
        stems = (table.name, LEGACY_TABLE_NAMES.get(table.name, table.name))
        matches = [
            name for stem in stems for name in (f"{stem}.csv", stem) if name in entries
        ]
        if matches:
            paths[table.name] = f"{csv_dir}/{matches[0]}"
    return paths


def ingest_csv_lines(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read a folder of input files as numbered raw lines with their ``file_path``.

    Large files are read in parallel blocks. A line number is the line's position within its
    block plus the line count of all preceding blocks.
    """
    line_dfs = [
        spark.read.text(path).select(
            col("_metadata.file_path"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("sequence"),
            lit(name).alias("entity"),
            col("value").alias("raw_line"),
        )
        for name, path in find_inputs(spark, csv_dir).items()
    ]
    if not line_dfs:
        return empty_table(spark, CSV_LINES.schema)
    lines = stage(union_all(line_dfs).withColumn("id_file", xxhash64("file_path")))
    block_key = ["id_file", "block"]
    running_line_count = F.sum("size").over(
        Window.partitionBy("id_file").orderBy("block")
    )
    block_offsets = (
        lines.groupBy(*block_key)
        .agg(count("*").alias("size"), F.max("sequence").alias("last"))
        .select(*block_key, (running_line_count - col("last")).alias("shift"))
    )
    numbered_lines = join_lookup(lines, block_offsets, block_key).withColumn(
        "line_no", expr("sequence + shift")
    )
    return numbered_lines.select(*CSV_LINES.columns, "file_path")


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash file metadata to detect added, removed or rewritten files without reading them."""
    files = spark.read.format("binaryFile").load(paths)
    summary = files.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    )
    return "{}:{}".format(*summary.collect()[0])
