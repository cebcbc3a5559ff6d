"""Market basket analysis. A basket is one customer's purchases on one day."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    sort_array,
)

from comptoir.operators.cooccurrence import Baskets
from comptoir.operators.graph import connected_components, page_rank
from comptoir.operators.joins import join_lookup
from comptoir.plans.catalog import with_categories
from comptoir.session import get_shuffle_partitions
from comptoir.sources.scratch import stage
from comptoir.sources.tables import Tables, open_tables

BASKET_KEY = ("id_client", "date_achat")
# Minimum number of shared baskets for an edge between two articles in the co-purchase graph.
MIN_SHARED_BASKETS = 2
DAMPING = 0.85


def _select_basket_lines(purchases: DataFrame) -> DataFrame:
    return purchases.select("id_transaction", *BASKET_KEY, "id_article")


def article_baskets(purchases: DataFrame) -> Baskets:
    return Baskets.of(_select_basket_lines(purchases), BASKET_KEY, "id_article")


def _with_article_counts(pairs: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Add ``nb_a`` and ``nb_b``, the number of baskets containing each article of a pair."""
    with_count_a = join_lookup(pairs, item_counts.toDF("a", "nb_a"), "a")
    return join_lookup(
        with_count_a, item_counts.toDF("b", "nb_b"), "b", keys_from=pairs
    )


def basket_pairs(purchases: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute confidence and lift for article pairs sharing at least ``min_baskets`` baskets."""
    baskets = article_baskets(purchases)
    pairs = _with_article_counts(
        stage(baskets.pair_counts(min_baskets)), stage(baskets.item_counts())
    )
    return pairs.selectExpr(
        "a AS article_a",
        "b AS article_b",
        "together AS nb_paniers",
        "together / nb_a AS confiance_ab",
        "together / nb_b AS confiance_ba",
        f"double(together) * {baskets.count()} / (double(nb_a) * nb_b) AS lift",
    )


def article_families(purchases: DataFrame, min_percent: int = 5) -> DataFrame:
    """Group articles into connected components, each identified by its lowest article id.

    An edge requires a Jaccard similarity of at least ``min_percent`` percent between two articles'
    basket sets, which prevents an article found in every basket from connecting all the others.
    """
    baskets = article_baskets(purchases)
    item_counts = stage(baskets.item_counts())
    pairs = _with_article_counts(
        stage(baskets.pair_counts(MIN_SHARED_BASKETS)), item_counts
    )
    union_size = col("nb_a") + col("nb_b") - col("together")
    edges = stage(
        pairs.filter(100 * col("together") >= min_percent * union_size).select("a", "b")
    )

    components = stage(connected_components(edges))
    families = components.groupBy("component").agg(
        F.min("node").alias("lowest"), count("*").alias("n")
    )
    item_families = join_lookup(components, families, "component").withColumnRenamed(
        "node", "item"
    )
    return item_counts.join(item_families, "item", "left").selectExpr(
        "item AS id_article",
        "coalesce(lowest, item) AS id_famille",
        "coalesce(n, 1) AS taille",
    )


def article_centrality(purchases: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute article PageRank on the co-purchase graph, weighted by shared basket count."""
    pairs = article_baskets(purchases).pair_counts(MIN_SHARED_BASKETS)
    edges = stage(pairs.withColumnRenamed("together", "weight"))
    return page_rank(edges, iterations, DAMPING).toDF(
        "id_article", "nb_voisins", "score"
    )


def frequent_category_sets(tables: Tables, one_in: int = 200) -> DataFrame:
    """Mine frequent category itemsets with a minimum support of ``1 / one_in``."""
    # collect_set is bounded by the number of categories, regardless of basket size.
    baskets = stage(
        with_categories(_select_basket_lines(tables["purchases"]), tables)
        .groupBy(*BASKET_KEY)
        .agg(collect_set("id_group").alias("items"))
        .select("items")
    )
    n_baskets = max(baskets.count(), 1)
    # Subtract 0.5 so that FPGrowth rounds the support back up to exactly the minimum basket count.
    support = (math.ceil(n_baskets / one_in) - 0.5) / n_baskets
    fp_growth = FPGrowth(
        minSupport=support, numPartitions=get_shuffle_partitions(baskets.sparkSession)
    )
    exploded_itemsets = fp_growth.fit(baskets).freqItemsets.withColumn(
        "id_group", explode("items")
    )
    return (
        join_lookup(exploded_itemsets, tables["product_groups"], "id_group")
        .groupBy("items", "freq")
        .agg(sort_array(collect_list("nom_group")).alias("categories"))
        .selectExpr(
            "categories",
            "size(items) AS taille",
            "freq AS nb_paniers",
            f"freq / {n_baskets} AS support",
        )
    )


def run_basket_pairs(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find articles that are bought together, with confidence and lift."""
    return basket_pairs(open_tables(spark, data_dir)["purchases"], min_baskets)


def run_article_families(
    spark: SparkSession, data_dir: str, min_percent: int = 5
) -> DataFrame:
    """Group articles into families: the connected components of the co-purchase graph."""
    return article_families(open_tables(spark, data_dir)["purchases"], min_percent)


def run_article_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank articles by centrality in the co-purchase graph to find anchor products."""
    return article_centrality(open_tables(spark, data_dir)["purchases"], iterations)


def run_frequent_category_sets(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Find category itemsets of any size that are frequently bought together."""
    return frequent_category_sets(open_tables(spark, data_dir), one_in)
