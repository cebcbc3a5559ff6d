"""Validate declared constraints with DataFrame checks, since Parquet does not enforce them.

Cross-row checks read only key columns and return only the violating keys. Records are then
flagged with a lookup join, so valid input is never shuffled in full and a key with millions
of duplicates is pre-aggregated to one row per task before any shuffle.
"""

from collections.abc import Mapping, Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when
from pyspark.sql.types import StringType

from comptoir.functions.fields import strict_cast
from comptoir.model import Table
from comptoir.operators.joins import join_lookup
from comptoir.session import run_concurrently

# Precomputed :func:`count_references` results, keyed by (table, column).
ReferenceCounts = Mapping[tuple[str, str], DataFrame]


def cast_columns(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast string columns to the table's schema; failed casts are null and listed in ``bad_columns``."""
    cast_fields = [
        column for column in table.fields if not isinstance(column.dataType, StringType)
    ]
    names = [column.name for column in cast_fields]
    casts = {f"_{c.name}": strict_cast(col(c.name), c.dataType) for c in cast_fields}
    failures = ", ".join(
        f"if({n} IS NOT NULL AND _{n} IS NULL, '{n}', NULL)" for n in names
    )
    return raw_df.withColumns(casts).selectExpr(
        *(f"_{name} AS {name}" if name in names else name for name in raw_df.columns),
        f"concat_ws(',', {failures}) AS bad_columns",
    )


def has_cast_error(column: str) -> Column:
    return expr(f"find_in_set('{column}', bad_columns) > 0")


def constraint_violation(table: Table) -> Column:
    """Return a typed row's NOT NULL ('missing') or range ('out_of_range') violation, else null."""
    missing = " OR ".join(f"{name} IS NULL" for name in table.required)
    in_range = " AND ".join(table.ranges.values()) or "true"
    return when(expr(missing), "missing").when(~expr(in_range), "out_of_range")


def record_error(table: Table) -> Column:
    """Return the first row-level error for a record from :func:`cast_columns`, or null if none."""
    return when(col("bad_columns") != "", "bad_type").otherwise(
        constraint_violation(table)
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``n_records`` count, ignoring keys that contain a null."""
    key_counts = df.groupBy(*key).agg(count("*").alias("n_records"))
    return key_counts.filter("n_records > 1").dropna(subset=list(key))


def count_references(df: DataFrame, column: str) -> DataFrame:
    """Count the records for each ID in ``column`` as ``n_records``."""
    return df.groupBy(column).agg(count("*").alias("n_records"))


def find_orphan_keys(
    df: DataFrame,
    column: str,
    parent_df: DataFrame,
    reference_counts: DataFrame | None = None,
) -> DataFrame:
    """Return IDs in ``column`` missing from the same column of ``parent_df``, with ``n_records``.

    Pass the result of :func:`count_references` as ``reference_counts`` to avoid rescanning ``df``.
    """
    if reference_counts is None:
        reference_counts = count_references(df, column)
    return reference_counts.join(
        parent_df.select(column).distinct(), column, "left_anti"
    ).dropna()


def _find_key_violations(
    table_dfs: Mapping[str, DataFrame], table: Table, record_counts: DataFrame | None
) -> list[tuple[Sequence[str], DataFrame]]:
    """Return the columns and violating values for each unique key and foreign key of a table."""
    df = table_dfs[table.name]

    def get_reference_counts(column: str) -> DataFrame | None:
        if record_counts is None or column not in record_counts.columns:
            return None
        return record_counts.groupBy(column).agg(F.sum("n_records").alias("n_records"))

    return [(key, find_duplicate_keys(df, key)) for key in table.keys] + [
        (
            (column,),
            find_orphan_keys(
                df, column, table_dfs[parent], get_reference_counts(column)
            ),
        )
        for column, parent in table.parents.items()
    ]


def count_invalid_records(
    table_dfs: Mapping[str, DataFrame],
    table: Table,
    row_error: Column,
    record_counts: DataFrame | None = None,
) -> DataFrame:
    """Return one row with a table's total (``n_records``) and invalid (``n_faulty``) record counts.

    A record is invalid if it has a ``row_error``, a duplicate key or an orphan foreign key. Key
    constraints are checked concurrently, and only those with violations are joined back.

    ``record_counts`` optionally holds precomputed ``n_records``, grouped by one foreign key and
    ``has_fault``. It is used instead of the records to check that foreign key and, if there are
    no key violations, to compute the totals.
    """
    df = table_dfs[table.name]
    flagged = df.withColumn("fault", row_error)
    violations = _find_key_violations(table_dfs, table, record_counts)
    is_violated = run_concurrently(
        df.sparkSession, lambda pair: not pair[1].isEmpty(), violations
    )
    if record_counts is not None and not any(is_violated):
        return record_counts.selectExpr(
            f"'{table.name}' AS entity",
            "zeroifnull(sum(n_records)) AS n_records",
            "zeroifnull(sum(if(has_fault, n_records, 0))) AS n_faulty",
        )
    for key, invalid_keys in compress(violations, is_violated):
        flagged = (
            join_lookup(flagged, invalid_keys, key, "left", keys_from=df)
            .withColumn(
                "fault", expr("coalesce(fault, if(n_records > 0, 'bad_key', NULL))")
            )
            .drop("n_records")
        )
    return flagged.agg(
        lit(table.name).alias("entity"),
        count("*").alias("n_records"),
        count("fault").alias("n_faulty"),
    )
