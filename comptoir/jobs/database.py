"""Reset, register and audit the database of six tables and two views."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from comptoir.functions.money import amount_or_zero, total
from comptoir.jobs.incremental import BUYER_TOTALS, PROCESSED_MESSAGES, SEASON_SUMMARY
from comptoir.jobs.merge import history_table_name
from comptoir.model import (
    ARTICLES,
    DATABASE_TABLES,
    LEGACY_TABLE_NAMES,
    PURCHASES,
    RFM_SCORES,
    Table,
)
from comptoir.operators.constraints import (
    ReferenceCounts,
    count_invalid_records,
    find_orphan_keys,
    constraint_violation,
)
from comptoir.operators.tables import union_all
from comptoir.plans.reports import register_views
from comptoir.sources.tables import Tables, open_tables
from comptoir.sources.warehouse import StagedWrite, Warehouse

# The column whose sum serves as a table's control total.
CONTROL_AMOUNTS = {
    "articles": "prix",
    "purchases": "prix_total",
    "rfm_scores": "montant",
}
# Metadata key identifying an input that has been loaded but whose buyers are not yet scored.
AWAITING_SCORES = "awaiting_scores"
QUARANTINE = "quarantine"
IMPORTED_RECORDS = "taken_over_records"
# Job state tables that are scoped to one database load and must not carry over to the next.
LOAD_HISTORY = (
    QUARANTINE,
    IMPORTED_RECORDS,
    history_table_name(PURCHASES),
    history_table_name(ARTICLES),
    SEASON_SUMMARY.name,
    SEASON_SUMMARY.ledger,
    BUYER_TOTALS,
    PROCESSED_MESSAGES,
)


def reset_database(
    warehouse: Warehouse,
    table_data: Mapping[str, DataFrame | StagedWrite],
    source: str | None = None,
) -> None:
    """Recreate the six tables with their declared schemas, containing only ``table_data``.

    The swap is atomic, so readers never see a partially loaded database.
    """
    schemas = {table.name: table.schema for table in DATABASE_TABLES}
    metadata = {AWAITING_SCORES: source}
    warehouse.publish(
        drop=LOAD_HISTORY, reset=schemas, replace=table_data, notes=metadata
    )
    register_database(warehouse)


def register_tables(tables: Tables, names: Iterable[str]) -> None:
    """Register the named tables and their legacy aliases as temporary views."""
    for name in names:
        df = tables[name]
        df.createOrReplaceTempView(name)
        if name in LEGACY_TABLE_NAMES:
            df.createOrReplaceTempView(LEGACY_TABLE_NAMES[name])


def register_database(tables: Tables) -> None:
    """Register the six tables and both report views as temporary views."""
    register_tables(tables, (table.name for table in DATABASE_TABLES))
    register_views(tables)


def control_total(table: Table) -> Column:
    """Return an aggregate expression for the table's control total, or 0 if it has none."""
    return amount_or_zero(total(CONTROL_AMOUNTS.get(table.name, lit(0)))).alias(
        "amount"
    )


def get_load_counts(
    tables: Tables, table_defs: Iterable[Table] = DATABASE_TABLES
) -> DataFrame:
    """Return the row count and control total of each existing table."""
    return union_all(
        tables[table.name].agg(
            lit(table.name).alias("entity"),
            count("*").alias("n_rows"),
            control_total(table),
        )
        for table in table_defs
        if table.name in tables
    )


def audit_tables(tables: Tables) -> DataFrame:
    """Count the rows that violate a declared constraint in each stored table.

    Loads validate what they write, but other tools can write Parquet files directly.
    The RFM scores table is also audited if it exists.
    """
    table_defs = [
        table
        for table in DATABASE_TABLES
        if table is not RFM_SCORES or table.name in tables
    ]
    return union_all(
        count_invalid_records(tables, table, constraint_violation(table))
        for table in table_defs
    )


def broken_references(
    tables: Tables, ref_counts: ReferenceCounts | None = None
) -> DataFrame:
    """Return each orphan foreign key in the six tables with its row count, ``n_records``."""

    def find_orphans(name: str, column: str, parent: str) -> DataFrame:
        key_counts = (ref_counts or {}).get((name, column))
        return find_orphan_keys(tables[name], column, tables[parent], key_counts)

    return union_all(
        find_orphans(table.name, column, parent).selectExpr(
            f"'{table.name}' AS entity",
            f"'{parent}' AS parent",
            f"{column} AS id",
            "n_records",
        )
        for table in DATABASE_TABLES
        for column, parent in table.parents.items()
    )


def run_audit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate a not-null, range, unique or foreign key constraint."""
    return audit_tables(open_tables(spark, data_dir))


def run_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's row count and control total to reconcile a load with its source."""
    return get_load_counts(open_tables(spark, data_dir))
