"""Standard sales reports and the two temporary views exposed to SQL users.

String comparisons are exact, a null season forms its own group, and every sort ends with a
tie-breaker key for deterministic results. Season comes from the article, never the purchase date.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, desc, lit, row_number

from comptoir.functions.money import AMOUNT_TYPE, mean_amount, total
from comptoir.operators.joins import join_lookup
from comptoir.plans.catalog import article_totals, with_categories
from comptoir.sources.scratch import stage
from comptoir.sources.tables import Tables, open_tables

SEASON_VIEW = "vue_ventes_par_saison"
ARTICLE_VIEW = "vue_top_articles"
HIGH_SPEND_THRESHOLD = Decimal(500)
RECENT_DAYS = 14


def priciest_articles(
    articles: DataFrame, season: str = "Été", limit: int = 10
) -> DataFrame:
    """Return the most expensive articles of a season, including unsold ones."""
    return (
        articles.filter(col("saison") == season)
        .select("id_article", "nom", "couleur", "prix")
        .orderBy(desc("prix"), "id_article")
        .limit(limit)
    )


def _buyer_spend(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("id_client").agg(
        count("*").alias("nb_achats"), total("prix_total").alias("depense_totale")
    )


def big_spenders(
    purchases: DataFrame, threshold: Decimal = HIGH_SPEND_THRESHOLD
) -> DataFrame:
    """Return buyers whose total spend is strictly above ``threshold``."""
    return (
        _buyer_spend(purchases)
        .filter(col("depense_totale") > threshold)
        .orderBy(desc("depense_totale"), "id_client")
    )


def top_customers(
    purchases: DataFrame, customers: DataFrame, country: str = "France", limit: int = 10
) -> DataFrame:
    """Return a country's top customers by spend. A negative ``limit`` returns all of them."""
    return top_spenders(_buyer_spend(purchases), customers, country, limit)


def top_spenders(
    spend: DataFrame, customers: DataFrame, country: str, limit: int
) -> DataFrame:
    """Compute :func:`top_customers` from per-buyer ``depense_totale`` and ``nb_achats``."""
    ranked = (
        spend.join(customers.filter(col("pays") == country), "id_client")
        .select("id_client", "pays", "statut_membre", "depense_totale", "nb_achats")
        .orderBy(desc("depense_totale"), "id_client")
    )
    return ranked if limit < 0 else ranked.limit(limit)


def latest_sales(tables: Tables, limit: int = 50) -> DataFrame:
    """Return the latest sales, with one row per purchase and product group.

    The last ``RECENT_DAYS`` days almost always yield ``limit`` rows, so the full history is
    joined only as a fallback.
    """
    purchases = tables["purchases"]
    sort_keys = [desc("date_achat"), "id_transaction", "id_group"]
    countries = tables["customers"].select("id_client", "pays")
    articles = tables["articles"].select(
        "id_article", col("nom").alias("article"), "saison"
    )

    def build_report(candidates: DataFrame) -> DataFrame:
        sales = join_lookup(candidates, countries, "id_client")
        sales = join_lookup(sales, articles, "id_article", keys_from=candidates)
        return with_categories(sales, tables).orderBy(*sort_keys).limit(limit)

    max_date = purchases.agg(F.max("date_achat")).collect()[0][0]
    is_recent = col("date_achat") > date_sub(lit(max_date).cast("date"), RECENT_DAYS)
    report = stage(build_report(purchases.filter(is_recent)))
    if report.count() < limit:
        report = build_report(purchases)
    return (
        report.orderBy(*sort_keys)
        .limit(limit)
        .select(
            "id_transaction",
            "id_client",
            "pays",
            "article",
            "saison",
            "categorie",
            "date_achat",
            "prix_total",
            "canal",
        )
    )


def country_revenue(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate revenue by country, pre-aggregating by buyer to avoid a distinct count."""
    return (
        _buyer_spend(purchases)
        .join(customers, "id_client")
        .groupBy("pays")
        .agg(
            F.sum("nb_achats").alias("nb_transactions"),
            total("depense_totale").alias("ca_total"),
            count("*").alias("nb_clients"),
        )
        .withColumn("ca_par_client", mean_amount("ca_total", "nb_clients"))
        .orderBy(desc("ca_total"), "pays")
    )


def above_season_average(articles: DataFrame) -> DataFrame:
    """Return articles priced strictly above their season's unrounded mean price."""
    season_totals = articles.groupBy("saison").agg(
        total("prix").alias("somme_prix"), count("*").alias("nb_articles")
    )
    mean_price = mean_amount("somme_prix", "nb_articles").cast("decimal(8,2)")
    return (
        join_lookup(
            articles.select("id_article", "nom", "saison", "prix"),
            season_totals,
            "saison",
        )
        .filter("prix * nb_articles > somme_prix")
        .select(
            "id_article", "nom", "saison", "prix", mean_price.alias("prix_moyen_saison")
        )
        .orderBy("saison", desc("prix"), "id_article")
    )


def channel_sales(purchases: DataFrame) -> DataFrame:
    """Aggregate sales by channel. Each purchase counts once, so rows sum to total revenue."""
    return (
        purchases.groupBy("canal")
        .agg(count("*").alias("nb_commandes"), total("prix_total").alias("ca_total"))
        .withColumn("panier_moyen", mean_amount("ca_total", "nb_commandes"))
        .orderBy(desc("ca_total"), "canal")
    )


def season_group_sales(
    tables: Tables, sales_totals: DataFrame | None = None
) -> DataFrame:
    """Aggregate sales by season and group. A purchase counts in full in each of its groups.

    Pass ``sales_totals`` to reuse precomputed :func:`article_totals`.
    """
    return (
        with_categories(_join_article_attributes(tables, sales_totals), tables)
        .groupBy("saison", col("categorie").alias("nom_group"))
        .agg(total("ca_total").alias("ca_total"), F.sum("nb_ventes").alias("nb_ventes"))
    )


def top_group_per_season(
    tables: Tables, sales_totals: DataFrame | None = None
) -> DataFrame:
    """Return each season's top product group by revenue, breaking ties by ascending name."""
    rank_window = Window.partitionBy("saison").orderBy(desc("ca_total"), "nom_group")
    return (
        season_group_sales(tables, sales_totals)
        .withColumn("rang", row_number().over(rank_window))
        .filter("rang = 1")
        .drop("rang")
        .orderBy("saison")
    )


def season_sales(tables: Tables, sales_totals: DataFrame | None = None) -> DataFrame:
    """Compute sales count, revenue and mean line amount by season, excluding unknown articles."""
    return (
        _join_article_attributes(tables, sales_totals)
        .groupBy("saison")
        .agg(
            F.sum("nb_ventes").alias("nb_ventes"),
            total("ca_total").alias("chiffre_affaires"),
        )
        .withColumn("panier_moyen", mean_amount("chiffre_affaires", "nb_ventes"))
    )


def article_sales(tables: Tables, sales_totals: DataFrame | None = None) -> DataFrame:
    """Return sales by article and product group, repeating the article's totals for each group.

    Links to unknown groups collapse into one null-named row, with totals counted once per link.
    """
    link_counts = (
        tables["article_product_groups"]
        .join(tables["product_groups"], "id_group", "left")
        .groupBy("id_article", "nom_group")
        .count()
    )
    multiplier = coalesce("count", lit(1))
    return (
        _join_article_attributes(tables, sales_totals, "nom")
        .join(link_counts, "id_article", "left")
        .select(
            "id_article",
            "nom",
            "saison",
            "nom_group",
            (col("nb_ventes") * multiplier).alias("nb_ventes"),
            (col("ca_total") * multiplier).cast(AMOUNT_TYPE).alias("ca_total"),
        )
        .orderBy(desc("ca_total"), "id_article", "nom_group")
    )


def _join_article_attributes(
    tables: Tables, totals: DataFrame | None, *extra_cols: str
) -> DataFrame:
    totals = article_totals(tables["purchases"]) if totals is None else totals
    return totals.join(
        tables["articles"].select("id_article", "saison", *extra_cols), "id_article"
    )


def register_views(tables: Tables) -> None:
    """Register the season and article sales temporary views in the current session."""
    season_sales(tables).createOrReplaceTempView(SEASON_VIEW)
    article_sales(tables).createOrReplaceTempView(ARTICLE_VIEW)


def rank_seasons(season_totals: DataFrame) -> DataFrame:
    """Sort the output of :func:`season_sales` by descending revenue."""
    return season_totals.orderBy(desc("chiffre_affaires"), "saison")


def run_priciest_articles(
    spark: SparkSession, data_dir: str, season: str = "Été", limit: int = 10
) -> DataFrame:
    """List the most expensive articles of a season."""
    return priciest_articles(open_tables(spark, data_dir)["articles"], season, limit)


def run_big_spenders(
    spark: SparkSession, data_dir: str, threshold: Decimal = HIGH_SPEND_THRESHOLD
) -> DataFrame:
    """List the customers who spent more than a threshold."""
    return big_spenders(open_tables(spark, data_dir)["purchases"], threshold)


def run_top_customers(
    spark: SparkSession, data_dir: str, country: str = "France", limit: int = 10
) -> DataFrame:
    """List a country's top customers by spend."""
    tables = open_tables(spark, data_dir)
    return top_customers(tables["purchases"], tables["customers"], country, limit)


def run_latest_sales(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """List the latest sales with customer, article and category."""
    return latest_sales(open_tables(spark, data_dir), limit)


def run_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, buyer count and revenue per buyer for each country."""
    tables = open_tables(spark, data_dir)
    return country_revenue(tables["purchases"], tables["customers"])


def run_above_season_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the articles priced above the mean price of their season."""
    return above_season_average(open_tables(spark, data_dir)["articles"])


def run_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales count, revenue and mean line amount by channel."""
    return channel_sales(open_tables(spark, data_dir)["purchases"])


def run_season_group_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and sales count by season and product group."""
    return season_group_sales(open_tables(spark, data_dir))


def run_top_group_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product group with the highest revenue in each season."""
    return top_group_per_season(open_tables(spark, data_dir))


def run_season_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the season sales view and return its rows by descending revenue."""
    season_sales(open_tables(spark, data_dir)).createOrReplaceTempView(SEASON_VIEW)
    return rank_seasons(spark.sql(f"SELECT * FROM {SEASON_VIEW}"))


def run_article_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view of sales by article and product group and return its rows."""
    article_sales(open_tables(spark, data_dir)).createOrReplaceTempView(ARTICLE_VIEW)
    return spark.sql(f"SELECT * FROM {ARTICLE_VIEW}")
