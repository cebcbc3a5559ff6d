"""Normalize categorical labels so that reports group spelling variants together."""

import unicodedata

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, desc, first, udf

from comptoir.operators.joins import join_lookup
from comptoir.operators.tables import union_all
from comptoir.sources.tables import Tables, open_warehouse
from comptoir.sources.warehouse import Warehouse

LABEL_COLUMNS = {
    "customers": ["pays", "statut_membre"],
    "articles": ["saison"],
    "purchases": ["canal"],
}
LABEL_MAPPING = "label_spellings"


def label_spellings(tables: Tables) -> DataFrame:
    """Return each label variant with its row count and canonical spelling, ``valeur_retenue``.

    Variants of a label differ only in surrounding spaces, case or Unicode normalization form.
    The most frequent variant is canonical, with ties broken by code point order.
    """
    values = union_all(
        tables[name].unpivot([], columns, "column_name", "valeur")
        for name, columns in LABEL_COLUMNS.items()
    )
    counts = (
        values.dropna().groupBy("column_name", "valeur").agg(count("*").alias("n_rows"))
    )
    # Spark has no built-in NFC normalization. The Python UDF runs only on distinct values.
    normalize_udf = udf(
        lambda value: unicodedata.normalize("NFC", value.strip(" ").lower())
    )
    by_frequency = Window.partitionBy("column_name", "label").orderBy(
        desc("n_rows"), "valeur"
    )
    canonical = first("valeur").over(by_frequency).alias("valeur_retenue")
    return counts.withColumn("label", normalize_udf("valeur")).select(
        *counts.columns, canonical
    )


def normalize_labels(warehouse: Warehouse) -> DataFrame:
    """Rewrite the tables with canonical spellings, and store and return the mapping."""
    mapping = warehouse.draft(LABEL_MAPPING, label_spellings(warehouse))
    corrections = mapping.rows.filter("valeur != valeur_retenue")

    def normalize(name: str) -> DataFrame:
        df = source_df = warehouse[name]
        for column in LABEL_COLUMNS[name]:
            lookup = corrections.filter(col("column_name") == column)
            lookup = lookup.select(col("valeur").alias(column), "valeur_retenue")
            df = join_lookup(df, lookup, column, "left", keys_from=source_df)
            canonical = coalesce("valeur_retenue", column)
            df = df.withColumn(column, canonical).select(source_df.columns)
        return df

    warehouse.publish(
        replace={LABEL_MAPPING: mapping} | {n: normalize(n) for n in LABEL_COLUMNS}
    )
    return warehouse[LABEL_MAPPING]


def run_unify_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize country, membership status, season and channel labels across all tables."""
    return normalize_labels(open_warehouse(spark, data_dir, output))
