"""Load a delivery into the database, either all-or-nothing or with invalid records quarantined."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from comptoir.functions.fields import has_malformed_quotes
from comptoir.jobs.database import QUARANTINE, get_load_counts, reset_database
from comptoir.model import SOURCE_TABLES, Table
from comptoir.operators.constraints import (
    count_invalid_records,
    find_orphan_keys,
    record_error,
    find_duplicate_keys,
)
from comptoir.operators.joins import join_lookup, with_exists_flag
from comptoir.operators.tables import union_all
from comptoir.session import run_concurrently
from comptoir.sources.csv_lines import read_records
from comptoir.sources.scratch import scope, stage
from comptoir.sources.tables import open_warehouse
from comptoir.sources.warehouse import StagedWrite, Warehouse, empty_table

log = logging.getLogger(__name__)

LOADED = "loaded"


def load_all_or_nothing(
    warehouse: Warehouse,
    inputs: Mapping[str, DataFrame | StagedWrite],
    source_fingerprint: str | None = None,
    precomputed_counts: Mapping[str, DataFrame] | None = None,
) -> tuple[bool, DataFrame]:
    """Load typed records only if all five tables are present and every record is valid.

    Otherwise every table is left empty. Records are parsed and staged once, then validated in
    place; an input may already be a staged write. Returns whether the tables were published and,
    per table, ``n_records`` and ``n_faulty``. ``source_fingerprint`` identifies the input for a
    restart. ``precomputed_counts`` holds per-table counts for :func:`count_invalid_records`.
    """
    spark = warehouse.spark

    def stage_table(table: Table) -> tuple[str, StagedWrite]:
        parsed = inputs.get(table.name)
        if isinstance(parsed, StagedWrite):
            return table.name, parsed
        if parsed is None:
            parsed = empty_table(spark, table.schema).withColumn("bad_columns", lit(""))
        return table.name, warehouse.draft(
            table.name, parsed.select(*table.columns, "bad_columns")
        )

    staged_writes = dict(run_concurrently(spark, stage_table, SOURCE_TABLES))
    records = {name: staged.rows for name, staged in staged_writes.items()}

    def audit_table(table: Table) -> DataFrame:
        table_counts = (precomputed_counts or {}).get(table.name)
        return stage(
            count_invalid_records(records, table, record_error(table), table_counts)
        )

    counts = union_all(run_concurrently(spark, audit_table, SOURCE_TABLES))
    missing = [name for name in records if name not in inputs]
    invalid_counts = {
        row.entity: row.n_faulty for row in counts.collect() if row.n_faulty
    }
    if missing or invalid_counts:
        log.warning(
            "Nothing loaded. Missing inputs: %s. Faulty records: %s",
            missing,
            invalid_counts,
        )
        reset_database(warehouse, {})
        return False, counts
    reset_database(warehouse, staged_writes, source_fingerprint)
    return True, counts


def split_valid_and_rejected(
    lines: DataFrame,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split a delivery into valid records per table and rejected lines.

    Each line is one record. A rejected record gets the first ``outcome`` that applies:
    bad_quoting, bad_type, missing, out_of_range, conflict (shares a key with a different record),
    repeat (exact duplicate of an earlier record) or orphan (has no valid parent record).
    """
    spark = lines.sparkSession
    names = [table.name for table in SOURCE_TABLES]
    parsed = run_concurrently(spark, partial(_validate_records, lines), SOURCE_TABLES)
    validated = dict(zip(names, parsed, strict=True))
    classified = run_concurrently(
        spark, partial(_mark_orphans, validated), SOURCE_TABLES
    )
    valid = {
        table.name: records.filter("outcome IS NULL").select(*table.columns)
        for table, records in zip(SOURCE_TABLES, classified, strict=True)
    }
    all_lines = union_all(
        records.select(*lines.columns, "outcome") for records in classified
    )
    return valid, all_lines.filter("outcome IS NOT NULL")


def load_with_quarantine(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load the valid records from :func:`split_valid_and_rejected` and quarantine the rest.

    Returns record counts per table and outcome, computed from the written tables.
    """
    with scope(warehouse.spark):
        valid, rejected = split_valid_and_rejected(lines)
        reset_database(warehouse, {**valid, QUARANTINE: rejected})

    loaded = (
        warehouse[name].select(lit(name).alias("entity"), lit(LOADED).alias("outcome"))
        for name in valid
    )
    outcomes = union_all([warehouse[QUARANTINE].select("entity", "outcome"), *loaded])
    return outcomes.groupBy("entity", "outcome").agg(count("*").alias("n_records"))


def _validate_records(lines: DataFrame, table: Table) -> DataFrame:
    """Parse records and set ``outcome`` from the single-table checks, or null if they all pass."""
    error = when(has_malformed_quotes(col("raw_line")), "bad_quoting").otherwise(
        record_error(table)
    )
    parsed = read_records(lines, table).withColumn("outcome", error)
    records = stage(parsed.select(*lines.columns, *table.columns, "outcome"))
    valid = records.filter("outcome IS NULL").select(
        "id_file", "line_no", *table.columns
    )
    content = struct(*table.columns)
    position = struct("id_file", "line_no")
    flagged = records.withColumns({"conflict": lit(False), "repeat": lit(False)})
    for key in table.keys:
        duplicate_keys = (
            join_lookup(valid, find_duplicate_keys(valid, key), key, "left_semi")
            .groupBy(*key)
            .agg(
                (F.min(content) != F.max(content)).alias("differ"),
                F.min(position).alias("first"),
            )
        )
        flagged = (
            join_lookup(flagged, stage(duplicate_keys), key, "left", keys_from=records)
            .withColumns(
                {
                    "conflict": col("conflict") | col("differ"),
                    "repeat": col("repeat") | (position != col("first")),
                }
            )
            .drop("differ", "first")
        )
    key_violation = when(col("conflict"), "conflict").when(col("repeat"), "repeat")
    return flagged.withColumn("outcome", coalesce("outcome", key_violation)).select(
        *records.columns
    )


def _mark_orphans(screened: Mapping[str, DataFrame], table: Table) -> DataFrame:
    """Mark otherwise valid records as orphans if a foreign key has no valid parent record.

    One pass is enough because parent tables have no foreign keys of their own.
    """
    records = screened[table.name]
    flagged = records
    for column, parent in table.parents.items():
        orphan_keys = find_orphan_keys(
            records, column, screened[parent].filter("outcome IS NULL")
        )
        flagged = (
            with_exists_flag(flagged, stage(orphan_keys), column, "orphan")
            .withColumn("outcome", coalesce("outcome", when(col("orphan"), "orphan")))
            .drop("orphan")
        )
    return flagged


def run_csv_load_all_or_nothing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a delivery atomically: any invalid record or missing file leaves all tables empty."""
    warehouse = open_warehouse(spark, data_dir, output)
    lines = warehouse["csv_lines"]
    tables = {table.name: table for table in SOURCE_TABLES}
    entities = (
        lines.filter(col("entity").isin(*tables)).select("entity").distinct().collect()
    )
    inputs = {name: read_records(lines, tables[name]) for (name,) in entities}
    published, counts = load_all_or_nothing(warehouse, inputs)
    stored_counts = get_load_counts(warehouse, SOURCE_TABLES).selectExpr(
        "entity", "n_rows AS n_stored"
    )
    return counts.withColumn("published", lit(published)).join(stored_counts, "entity")


def run_csv_load_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a delivery's valid records, quarantine the rest and return counts by outcome."""
    warehouse = open_warehouse(spark, data_dir, output)
    return load_with_quarantine(warehouse, warehouse["csv_lines"])
