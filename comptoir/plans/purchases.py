"""Line-level purchase analyses: ranking and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from comptoir.functions.money import AMOUNT_TYPE
from comptoir.operators.joins import salted_partitions
from comptoir.operators.ranking import quantile_bin, with_position
from comptoir.plans.rfm import QUINTILES
from comptoir.sources.tables import open_tables


def purchase_amount_rank(purchases: DataFrame) -> DataFrame:
    """Compute each purchase's exact rank and quintile by amount, breaking ties by id."""
    amounts = purchases.select("id_transaction", "prix_total")
    row_count = lit(amounts.count()).cast("bigint")
    ranked = with_position(amounts, ["prix_total", "id_transaction"], "rang")
    return ranked.withColumn(
        "quintile", quantile_bin(col("rang"), row_count, QUINTILES)
    )


def double_scans(purchases: DataFrame) -> DataFrame:
    """Find duplicate lines that differ only by id, such as an article scanned twice at checkout.

    Reports do not deduplicate these lines. ``ca_en_trop`` is the revenue from all but the first.
    """
    group_cols = [name for name in purchases.columns if name != "id_transaction"]
    # Nearly all lines are unique, so map-side aggregation would only buffer them in memory.
    return (
        salted_partitions(purchases, group_cols, ["id_transaction"])
        .groupBy(*group_cols, "salt")
        .agg(F.min("id_transaction").alias("first"), count("*").alias("copies"))
        .filter("copies > 1 OR salt IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            F.min("first").alias("premiere_transaction"),
            F.sum("copies").alias("nb_lignes"),
        )
        .filter("nb_lignes > 1")
        .withColumn(
            "ca_en_trop", expr("(nb_lignes - 1) * prix_total").cast(AMOUNT_TYPE)
        )
    )


def run_double_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List suspected duplicate purchase lines and the excess revenue they add."""
    return double_scans(open_tables(spark, data_dir)["purchases"])


def run_purchase_amount_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each purchase's exact rank and quintile by amount."""
    return purchase_amount_rank(open_tables(spark, data_dir)["purchases"])
