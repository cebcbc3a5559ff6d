"""Data quality checks for a batch of CSV files, one per constraint type.

Each check runs on every record, even those that fail other checks, so the sender can fix
all violations at once. This module does not load data into the warehouse.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    find_in_set,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from comptoir.functions.money import AMOUNT_TYPE
from comptoir.model import SOURCE_TABLES, PURCHASES, Table
from comptoir.operators.constraints import (
    has_cast_error,
    find_orphan_keys,
    find_duplicate_keys,
)
from comptoir.operators.joins import join_lookup
from comptoir.operators.tables import union_all
from comptoir.sources.csv_lines import read_records
from comptoir.sources.scratch import stage
from comptoir.sources.tables import open_tables


def check_not_null(lines: DataFrame) -> DataFrame:
    """Count missing values and cast errors per required column."""

    def count_violations(table: Table) -> DataFrame:
        column_stats = [
            struct(
                lit(table.name).alias("entity"),
                lit(name).alias("column_name"),
                count("*").alias("n_records"),
                count_if(col(name).isNull() & ~has_cast_error(name)).alias("n_null"),
                count_if(has_cast_error(name)).alias("n_ill_typed"),
            )
            for name in table.required
        ]
        summary = read_records(lines, table).agg(array(*column_stats).alias("counts"))
        return summary.select(inline("counts"))

    return union_all(map(count_violations, SOURCE_TABLES))


def check_range(lines: DataFrame) -> DataFrame:
    """Find records with out-of-range values, ignoring nulls and cast errors."""
    return union_all(
        read_records(lines, table)
        .filter(f"NOT ({condition})")
        .select(
            "id_file",
            "line_no",
            "entity",
            lit(column).alias("column_name"),
            col(column).cast(AMOUNT_TYPE).alias("valeur"),
        )
        for table in SOURCE_TABLES
        for column, condition in table.ranges.items()
    )


def check_unique(lines: DataFrame) -> DataFrame:
    """Find duplicate keys. ``n_versions`` is 1 for exact duplicates and higher for conflicts."""

    def build_key_struct(key_cols: tuple[str, ...]) -> Column:
        value_sql = " || ',' || ".join(f"string({column})" for column in key_cols)
        return expr(
            f"struct('{','.join(key_cols)}' AS key_name, {value_sql} AS key_value)"
        )

    def explode_keys(table: Table) -> DataFrame:
        return read_records(lines, table).select(
            "entity",
            inline(array(*map(build_key_struct, table.keys))),
            to_json(struct(*table.columns)).alias("version"),
            "line_no",
        )

    join_keys = ["entity", "key_name", "key_value"]
    records = stage(union_all(map(explode_keys, SOURCE_TABLES)))
    return (
        join_lookup(
            records, find_duplicate_keys(records, join_keys), join_keys, "left_semi"
        )
        .groupBy(*join_keys)
        .agg(
            count("*").alias("n_records"), count_distinct("version").alias("n_versions")
        )
    )


def check_foreign_keys(lines: DataFrame) -> DataFrame:
    """Find foreign key values with no matching record in the parent table."""
    records = {table.name: read_records(lines, table) for table in SOURCE_TABLES}
    return union_all(
        find_orphan_keys(records[table.name], column, records[parent]).select(
            lit(table.name).alias("entity"),
            lit(column).alias("column_name"),
            col(column).alias("missing_id"),
            "n_records",
        )
        for table in SOURCE_TABLES
        for column, parent in table.parents.items()
    )


def count_value_origins(lines: DataFrame) -> DataFrame:
    """Count provided, defaulted and missing values in columns that have a default."""

    def classify_origins(table: Table, column: str) -> DataFrame:
        origin = (
            when(find_in_set(lit(column), "defaulted_columns") > 0, "default")
            .when(col(column).isNull(), "missing")
            .otherwise("given")
        )
        records = read_records(lines, table)
        return records.select(
            "entity", origin.alias("origin"), col(column).alias("valeur")
        )

    return (
        union_all(
            classify_origins(table, column)
            for table in SOURCE_TABLES
            for column in table.defaults
        )
        .groupBy("entity", "origin", "valeur")
        .agg(count("*").alias("n_records"))
    )


def run_csv_purchases_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the purchase records in a CSV batch and list the columns that failed to cast."""
    records = read_records(open_tables(spark, data_dir)["csv_lines"], PURCHASES)
    return records.select("id_file", "line_no", *PURCHASES.columns, "bad_columns")


def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and cast errors in every required column of a CSV batch."""
    return check_not_null(open_tables(spark, data_dir)["csv_lines"])


def run_check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records in a CSV batch whose age, price or quantity is out of range."""
    return check_range(open_tables(spark, data_dir)["csv_lines"])


def run_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in a CSV batch, distinguishing exact duplicates from conflicts."""
    return check_unique(open_tables(spark, data_dir)["csv_lines"])


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no parent record in the same CSV batch."""
    return check_foreign_keys(open_tables(spark, data_dir)["csv_lines"])


def run_apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply status and channel defaults where a file omits the column; count values by origin."""
    return count_value_origins(open_tables(spark, data_dir)["csv_lines"])
