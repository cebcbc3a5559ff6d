"""Customer analyses: profiles, category affinity, repurchase intervals and cohort retention."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    floor,
    lag,
    lit,
    median,
    row_number,
    struct,
    when,
    zeroifnull,
)

from comptoir.functions.dates import month_label, month_number
from comptoir.functions.money import amount_or_zero, total
from comptoir.operators.joins import join_lookup, salted_partitions
from comptoir.plans import rfm
from comptoir.plans.catalog import with_categories
from comptoir.sources.scratch import stage
from comptoir.sources.tables import Tables, open_tables

AGE_BAND_YEARS = 10


def _mode(label_col: str, count_col: str) -> Column:
    """Aggregate to the label with the highest count, breaking ties by ascending label."""
    return F.min(struct(-col(count_col), label_col))[label_col]


def customer_profiles(tables: Tables, as_of: date = rfm.SCORING_DATE) -> DataFrame:
    """Build one marketing profile per customer, including customers with no purchases."""
    purchases = tables["purchases"]
    history = (
        purchases.groupBy("id_client", "canal")
        .agg(
            F.min("date_achat").alias("premier"),
            F.max("date_achat").alias("dernier"),
            count("*").alias("nb"),
            total("prix_total").alias("montant"),
        )
        .groupBy("id_client")
        .agg(
            F.min("premier").alias("premier_achat"),
            F.max("dernier").alias("dernier_achat"),
            datediff(lit(as_of), F.max("dernier")).alias("recence"),
            F.sum("nb").alias("frequence"),
            total("montant").alias("montant"),
            _mode("canal", "nb").alias("canal_prefere"),
        )
    )
    article_counts = purchases.groupBy("id_client").agg(
        count_distinct("id_article").alias("variete")
    )
    top_categories = (
        with_categories(
            purchases.select("id_transaction", "id_client", "id_article"), tables
        )
        .groupBy("id_client", "categorie")
        .count()
        .groupBy("id_client")
        .agg(_mode("categorie", "count").alias("categorie_preferee"))
    )
    profiles = tables["customers"].select("id_client")
    for attributes in (rfm.score_buyers(history), article_counts, top_categories):
        profiles = profiles.join(attributes, "id_client", "left")
    return profiles.select(
        "id_client",
        "premier_achat",
        "dernier_achat",
        zeroifnull("frequence").alias("nb_achats"),
        zeroifnull("variete").alias("nb_articles"),
        amount_or_zero("montant").alias("depense_totale"),
        "canal_prefere",
        "categorie_preferee",
        "segment",
    )


def segment_profile(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute size, revenue and mean age, recency and frequency by segment and member status."""
    return (
        scores.join(customers, "id_client")
        .groupBy("segment", "statut_membre")
        .agg(
            count("*").alias("nb_clients"),
            total("montant").alias("ca_total"),
            avg("age").alias("age_moyen"),
            avg("recence").alias("recence_moyenne"),
            avg("frequence").alias("frequence_moyenne"),
        )
    )


def segment_category_affinity(tables: Tables, segments: DataFrame) -> DataFrame:
    """Aggregate sales by segment and category; ``lift`` above 1 means the segment over-indexes."""
    purchases = tables["purchases"].drop("date_achat", "quantite", "canal")
    article_sales = stage(
        join_lookup(purchases, segments, "id_client")
        .groupBy("id_article", "segment")
        .agg(count("*").alias("nb_ventes"), total("prix_total").alias("ca_total"))
    )
    category_sales = stage(
        with_categories(article_sales, tables)
        .groupBy("segment", "categorie")
        .agg(F.sum("nb_ventes").alias("nb_ventes"), total("ca_total").alias("ca_total"))
    )
    sales = F.sum("nb_ventes")
    share_in_segment = col("nb_ventes") / sales.over(Window.partitionBy("segment"))
    share_overall = (
        sales.over(Window.partitionBy("categorie")) / category_sales.agg(sales).scalar()
    )
    return category_sales.withColumn("lift", share_in_segment / share_overall)


def profile_top_categories(tables: Tables, limit: int = 3) -> DataFrame:
    """Return the top categories by revenue per country, membership status, age band and season."""
    purchases = tables["purchases"].drop("date_achat", "quantite", "canal")
    categories = with_categories(
        tables["articles"].select("id_article", "saison"), tables
    )
    age_band = (floor(col("age") / AGE_BAND_YEARS) * AGE_BAND_YEARS).cast("int")
    profile_cols = ("pays", "statut_membre", "tranche_age", "saison")
    rank_window = Window.partitionBy(*profile_cols).orderBy(
        desc("ca_total"), "categorie"
    )
    buyers = tables["customers"].withColumn("tranche_age", age_band)
    buyers = buyers.select("id_client", "pays", "statut_membre", "tranche_age")
    sales = join_lookup(purchases, categories.drop("id_group"), "id_article")
    buyer_sales = (
        salted_partitions(sales, ["id_client"], ["id_transaction"], keys_from=purchases)
        .groupBy("id_client", "salt", "saison", "categorie")
        .agg(total("prix_total").alias("ca_total"), count("*").alias("nb_ventes"))
    )
    # A buyer salted across several partitions must be counted only once.
    salted_buyer_id = when(col("salt").isNotNull(), col("id_client")).alias(
        "split_buyer"
    )
    sum_exprs = [
        total("ca_total").alias("ca_total"),
        F.sum("nb_ventes").alias("nb_ventes"),
    ]
    return (
        join_lookup(buyer_sales, buyers, "id_client", keys_from=purchases)
        .groupBy(*profile_cols, "categorie", salted_buyer_id)
        .agg(*sum_exprs, count("*").alias("nb_parts"))
        .groupBy(*profile_cols, "categorie")
        .agg(
            *sum_exprs, expr("sum(if(split_buyer IS NULL, nb_parts, 1)) AS nb_clients")
        )
        .withColumn("rang", row_number().over(rank_window))
        .filter(col("rang") <= limit)
        .select(
            *profile_cols, "rang", "categorie", "ca_total", "nb_ventes", "nb_clients"
        )
    )


def repurchase_intervals(
    purchases: DataFrame, as_of: date = rfm.SCORING_DATE
) -> DataFrame:
    """Compute the maximum and median interval between purchase dates for each repeat buyer.

    A buyer is overdue once inactive for more than twice their median interval. Dates are
    deduplicated first to limit skew: even a reseller has at most one row per calendar day.
    """
    previous_date = lag("date_achat").over(
        Window.partitionBy("id_client").orderBy("date_achat")
    )
    recency_days = datediff(lit(as_of), F.max("date_achat"))
    return (
        purchases.select("id_client", "date_achat")
        .distinct()
        .withColumn("ecart", datediff("date_achat", previous_date))
        .filter("ecart IS NOT NULL")
        .groupBy("id_client")
        .agg(
            (count("*") + 1).alias("nb_jours"),
            F.max("ecart").alias("ecart_max"),
            median("ecart").cast("decimal(10,1)").alias("ecart_median"),
            (recency_days > 2 * median("ecart")).alias("en_retard"),
        )
    )


def signup_cohorts(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active members and revenue per monthly sign-up cohort, by months since sign-up."""
    members = customers.select(
        "id_client", month_number("date_inscription").alias("cohorte")
    )
    cohort_sizes = members.groupBy("cohorte").agg(count("*").alias("nb_inscrits"))
    activity = (
        purchases.groupBy("id_client", month_number("date_achat").alias("mois"))
        .agg(total("prix_total").alias("ca_total"))
        .join(members, "id_client")
        .groupBy("cohorte", (col("mois") - col("cohorte")).alias("anciennete"))
        .agg(count("*").alias("nb_actifs"), total("ca_total").alias("ca_total"))
    )
    return activity.join(cohort_sizes, "cohorte").select(
        month_label(col("cohorte")).alias("cohorte"),
        "anciennete",
        "nb_inscrits",
        "nb_actifs",
        "ca_total",
        (col("nb_actifs") / col("nb_inscrits")).alias("taux"),
    )


def run_customer_profiles(
    spark: SparkSession, data_dir: str, as_of: date = rfm.SCORING_DATE
) -> DataFrame:
    """Build one record per customer: history, favourite channel and category, and segment."""
    return customer_profiles(open_tables(spark, data_dir), as_of)


def run_segment_profile(
    spark: SparkSession, data_dir: str, as_of: date = rfm.SCORING_DATE
) -> DataFrame:
    """Summarize each customer segment by membership status."""
    tables = open_tables(spark, data_dir)
    return segment_profile(
        rfm.rfm_segmentation(tables["purchases"], as_of), tables["customers"]
    )


def run_segment_category_affinity(
    spark: SparkSession, data_dir: str, as_of: date = rfm.SCORING_DATE
) -> DataFrame:
    """Compare each segment's category mix with the overall category mix."""
    tables = open_tables(spark, data_dir)
    return segment_category_affinity(
        tables, rfm.buyer_segments(tables["purchases"], as_of)
    )


def run_profile_top_categories(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Find the best-selling categories for each customer profile and season."""
    return profile_top_categories(open_tables(spark, data_dir), limit)


def run_repurchase_intervals(
    spark: SparkSession, data_dir: str, as_of: date = rfm.SCORING_DATE
) -> DataFrame:
    """Compute each repeat buyer's median repurchase interval and flag overdue buyers."""
    return repurchase_intervals(open_tables(spark, data_dir)["purchases"], as_of)


def run_signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly retention and revenue for each sign-up cohort."""
    tables = open_tables(spark, data_dir)
    return signup_cohorts(tables["purchases"], tables["customers"])
