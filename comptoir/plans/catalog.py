"""Catalogue analyses: article categories, price bands, ABC classification and list prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, get, lit, when

from comptoir.functions.money import AMOUNT_TYPE, amount_or_zero, total
from comptoir.operators.joins import join_lookup
from comptoir.operators.quantiles import quantile_edges, value_bin
from comptoir.operators.ranking import with_running_totals
from comptoir.sources.scratch import stage
from comptoir.sources.tables import Tables, open_tables

PRICE_BANDS = 5
# ABC classes and their upper thresholds, as a cumulative percentage of revenue.
REVENUE_CLASSES = (("A", 80), ("B", 95))


def with_categories(df: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Add ``id_group`` and ``categorie``, repeating each row for every group its article maps to.

    An inner join keeps only mappings to known groups. A left join also keeps mappings to unknown
    groups and rows with no mapping, both with a null category.
    """
    categories = tables["product_groups"].select(
        "id_group", col("nom_group").alias("categorie")
    )
    with_groups = join_lookup(df, tables["article_product_groups"], "id_article", how)
    return join_lookup(with_groups, categories, "id_group", how)


def article_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate purchase count and revenue per article.

    Reports pre-aggregate with this to avoid join skew from best-selling articles.
    """
    return purchases.groupBy("id_article").agg(
        count("*").alias("nb_ventes"), total("prix_total").alias("ca_total")
    )


def article_price_quintiles(articles: DataFrame) -> DataFrame:
    """Assign articles to exact price quintiles with inclusive upper edges."""
    edge_values = quantile_edges(articles, "prix", "id_article", PRICE_BANDS)
    edges = [lit(value).cast("decimal(10,3)") for value in edge_values or [None]]
    binned = articles.select(
        "id_article", "prix", value_bin(col("prix"), edges[1:-1]).alias("quintile")
    )
    return binned.withColumns(
        {
            "borne_basse": get(array(*edges), col("quintile") - 1),
            "borne_haute": get(array(*edges), col("quintile")),
        }
    )


def article_abc(articles: DataFrame, purchases: DataFrame) -> DataFrame:
    """Rank all articles by revenue and assign ABC classes.

    An article's class depends on the cumulative revenue share of the articles ranked above it.
    Class D is dead stock: articles that never sold, or whose refunds offset their sales.
    """
    revenue = stage(
        articles.join(article_totals(purchases), "id_article", "left").select(
            "id_article", amount_or_zero("ca_total").alias("ca_total")
        )
    )
    ranked = with_running_totals(
        revenue.withColumn("highest_first", -col("ca_total")),
        order_by=["highest_first", "id_article"],
        totals={"rang": lit(1), "ca_cumule": col("ca_total")},
    )
    positive_total = revenue.filter("ca_total > 0").agg(total("ca_total")).scalar()
    preceding_total = (col("ca_cumule") - col("ca_total")).cast(AMOUNT_TYPE)
    revenue_class = when(col("ca_total") <= 0, "D")
    for name, percent in REVENUE_CLASSES:
        revenue_class = revenue_class.when(
            preceding_total * 100 < positive_total * percent, name
        )
    return ranked.select(
        "id_article",
        "ca_total",
        "rang",
        col("ca_cumule").cast(AMOUNT_TYPE),
        revenue_class.otherwise("C").alias("classe"),
    )


def price_lines(feed: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute each POS sale's list price and ``ecart``, the reported amount minus that price."""
    sales = (
        feed.filter("event_kind = 'sale' AND quantite > 0")
        .select("id_message", "id_article", "quantite", "prix_total")
        .distinct()
    )
    list_price = (col("prix") * col("quantite")).cast(AMOUNT_TYPE)
    priced = join_lookup(
        sales, articles.select("id_article", "prix"), "id_article", keys_from=feed
    )
    return priced.select(
        "id_message",
        "id_article",
        "quantite",
        col("prix").alias("prix_unitaire"),
        list_price.alias("prix_catalogue"),
        (col("prix_total") - list_price).cast(AMOUNT_TYPE).alias("ecart"),
    )


def run_article_price_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign articles to price quintiles, keeping equal prices in the same quintile."""
    return article_price_quintiles(open_tables(spark, data_dir)["articles"])


def run_article_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify articles by cumulative revenue, from best sellers to dead stock."""
    tables = open_tables(spark, data_dir)
    return article_abc(tables["articles"], tables["purchases"])


def run_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reported amount of each POS sale with its catalogue price."""
    tables = open_tables(spark, data_dir)
    return price_lines(tables["purchase_feed"], tables["articles"])
