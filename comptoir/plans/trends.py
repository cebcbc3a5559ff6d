"""Gap-filled time series of revenue and active buyers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from comptoir.functions.dates import month_label, month_number
from comptoir.functions.money import AMOUNT_TYPE, amount_or_zero, total
from comptoir.operators.tables import fill_periods, union_all
from comptoir.sources.scratch import stage
from comptoir.sources.tables import open_tables


def monthly_growth(purchases: DataFrame) -> DataFrame:
    """Compute monthly revenue by channel, with year-to-date totals and year-over-year growth."""
    revenue = stage(
        purchases.groupBy("canal", month_number("date_achat").alias("numero")).agg(
            total("prix_total").alias("ca_total")
        )
    )
    channel_window = Window.partitionBy("canal").orderBy("numero")
    ytd_window = Window.partitionBy("canal", floor(col("numero") / 12)).orderBy(
        "numero"
    )
    current = col("ca_total")
    prior = col("ca_an_precedent")
    return (
        fill_periods(revenue, ["canal"], "numero")
        .withColumn("ca_total", amount_or_zero("ca_total"))
        .select(
            "canal",
            month_label(col("numero")).alias("mois"),
            "ca_total",
            F.sum("ca_total")
            .over(ytd_window)
            .cast(AMOUNT_TYPE)
            .alias("ca_cumul_annee"),
            lag("ca_total", 12).over(channel_window).alias("ca_an_precedent"),
        )
        .withColumn(
            "croissance", when(prior > 0, (current - prior).cast("double") / prior)
        )
    )


def rolling_active_buyers(purchases: DataFrame, days: int = 90) -> DataFrame:
    """Compute exact distinct buyers and revenue over the trailing ``days`` for each calendar day.

    Each purchase date opens an activity interval that ends after ``days`` or at the buyer's next
    purchase. A running sum of +1/-1 deltas avoids replicating purchases across ``days`` windows.
    The sum is partitioned into buckets of ``days`` days, each of which depends only on intervals
    starting in that bucket or the previous one.
    """
    buyer_window = Window.partitionBy("id_client").orderBy("jour")
    intervals = stage(
        purchases.groupBy("id_client", unix_date("date_achat").alias("jour"))
        .agg(total("prix_total").alias("ca"))
        .withColumns(
            {
                "fin": least(lead("jour").over(buyer_window), col("jour") + days),
                "nouveau": lag("jour").over(buyer_window).isNull(),
            }
        )
        .groupBy("jour", "fin")
        .agg(
            count("*").alias("clients"),
            total("ca").alias("ca"),
            count_if("nouveau").alias("nouveaux"),
        )
    )
    bucket = floor(col("jour") / days)
    deltas = intervals.withColumn(
        "bloc", explode(array(bucket, bucket + 1))
    ).selectExpr(
        "bloc",
        "stack(3,"
        " jour, clients, ca, nouveaux,"
        " fin, -clients, NULL, NULL,"
        f" jour + {days}, NULL, -ca, NULL) AS (jour, clients, ca, nouveaux)",
    )
    date_spine = (
        intervals.agg(sequence(F.min("jour"), F.max("jour")).alias("jours"))
        .select(explode("jours").alias("jour"))
        .withColumns({"bloc": bucket, "affiche": lit(True)})
    )
    running_window = Window.partitionBy("bloc").orderBy("jour")
    return (
        union_all([deltas, date_spine])
        .groupBy("bloc", "jour")
        .agg(
            zeroifnull(F.sum(F.sum("clients")).over(running_window)).alias(
                "nb_clients"
            ),
            amount_or_zero(F.sum(total("ca")).over(running_window)).alias("ca_total"),
            zeroifnull(F.sum("nouveaux")).alias("nb_nouveaux"),
            bool_or("affiche").alias("affiche"),
        )
        .filter("affiche")
        .drop("bloc", "affiche")
        .withColumn("jour", date_from_unix_date("jour"))
    )


def run_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled monthly revenue by channel, with year-to-date totals and growth."""
    return monthly_growth(open_tables(spark, data_dir)["purchases"])


def run_rolling_active_buyers(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Report active buyers and revenue over a trailing window for each day."""
    return rolling_active_buyers(open_tables(spark, data_dir)["purchases"], days)
