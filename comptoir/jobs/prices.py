"""Build each article's price history as validity periods (SCD Type 2), with sales per period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    lag,
    lead,
    max_by,
    row_number,
    struct,
)

from comptoir.functions.dates import utc_day
from comptoir.functions.money import amount_or_zero, total
from comptoir.jobs.merge import validate_catalog
from comptoir.operators.joins import join_lookup
from comptoir.operators.tables import union_all
from comptoir.sources.feed import filter_valid_sales
from comptoir.sources.scratch import scope, stage
from comptoir.sources.tables import open_warehouse

PRICE_HISTORY = "article_price_history"
_ARTICLE_DAY = ["id_article", "jour"]


def build_price_periods(articles: DataFrame, catalog_feed: DataFrame) -> DataFrame:
    """Return one row per article and constant-price period, valid over ``[debut, fin)``.

    The stored price has a null ``debut`` and the latest price a null ``fin``. Among changes with
    the same timestamp, only the one with the highest ``id_change`` is used.
    """
    changes = (
        validate_catalog(catalog_feed)
        .filter("reason IS NULL")
        .groupBy("id_article", col("sent_at").alias("debut"))
        .agg(max_by("prix", "id_change").alias("prix"))
    )
    window = Window.partitionBy("id_article").orderBy(asc_nulls_first("debut"))
    return (
        union_all([changes, articles.select("id_article", "prix")])
        .withColumn("previous", lag("prix").over(window))
        .filter("prix IS DISTINCT FROM previous")
        .withColumns(
            {"rang": row_number().over(window), "fin": lead("debut").over(window)}
        )
        .select("id_article", "rang", "prix", "debut", "fin")
    )


def with_period_sales(periods: DataFrame, purchase_feed: DataFrame) -> DataFrame:
    """Add the count, quantity and revenue of the feed's sales sent in each of the ``periods``.

    Each sale joins only to the periods overlapping its day, so a long price history does not
    increase the join fan-out.
    """
    sales = stage(
        filter_valid_sales(purchase_feed)
        .select("id_message", "id_article", "sent_at", "quantite", "prix_total")
        .distinct()
        .withColumn("jour", utc_day("sent_at"))
    )
    period = struct("rang", "debut", "fin").alias("period")
    period_starts = periods.select("id_article", utc_day("debut").alias("jour"), period)
    # Forward-fill: a sales day sorts before periods starting that day and gets the active one.
    active_period = F.max("period").over(
        Window.partitionBy("id_article").orderBy("jour", "period")
    )
    sales_days = sales.select(_ARTICLE_DAY).distinct()
    periods_by_day = union_all([period_starts, sales_days]).withColumn(
        "period", active_period
    )
    period_sales = (
        join_lookup(sales, periods_by_day, _ARTICLE_DAY)
        .filter(
            "nvl(sent_at >= period.debut, true) AND nvl(sent_at < period.fin, true)"
        )
        .groupBy("id_article", "period.rang")
        .agg(
            count("*").alias("nb_ventes"),
            F.sum("quantite").alias("quantite"),
            total("prix_total").alias("ca_total"),
        )
    )
    history = periods.join(period_sales, ["id_article", "rang"], "left")
    return history.fillna(0, ["nb_ventes", "quantite"]).withColumn(
        "ca_total", amount_or_zero("ca_total")
    )


def run_article_price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every article's price history as validity periods with their sales totals."""
    warehouse = open_warehouse(spark, data_dir, output)
    with scope(spark):
        periods = stage(
            build_price_periods(warehouse["articles"], warehouse["catalog_feed"])
        )
        warehouse.publish(
            {PRICE_HISTORY: with_period_sales(periods, warehouse["purchase_feed"])}
        )
    return warehouse[PRICE_HISTORY]
