"""Item-to-item article recommendations based on basket co-occurrence."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    row_number,
    size,
    struct,
)

from comptoir.learning.models import FORECAST_START
from comptoir.operators.cooccurrence import Baskets
from comptoir.operators.joins import join_lookup, salted_partitions
from comptoir.operators.ranking import with_position
from comptoir.operators.tables import union_all
from comptoir.plans.baskets import MIN_SHARED_BASKETS, article_baskets
from comptoir.sources.scratch import scope, stage
from comptoir.sources.tables import open_warehouse
from comptoir.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

USER_ITEM_KEY = ["id_client", "id_article"]
# Minimum confidence of a link A -> B: the percentage of A's baskets that also contain B.
LINK_PERCENT = 2
# Added to each article's basket count to down-weight links with low support.
SHRINKAGE = 10
# For buyers with very long histories, the popularity ranking is scanned in chunks of this size.
PLACES_PER_TASK = 10_000
# Size of the top-ranked pool, in multiples of the limit. Enough unless a buyer owns most of it.
LISTS_AT_TOP = 5
# Weights are fixed-point integers (millionths), so their sum does not depend on row order.
MILLION = 1_000_000


def find_related_articles(
    baskets: Baskets, link_percent: int = LINK_PERCENT
) -> DataFrame:
    """Link each article to its neighbours (``voisin``), weighted by confidence (``poids``).

    Pair counts are exact for baskets of any size. The threshold is relative to the source
    article's basket count, so ubiquitous articles such as carrier bags get no outgoing links.
    """
    pairs = stage(baskets.pair_counts(MIN_SHARED_BASKETS))
    directed_pairs = pairs.selectExpr(
        "stack(2, a, b, b, a) AS (item, voisin)", "together"
    )
    weight = f"ceil(together / (baskets + {SHRINKAGE}) * {MILLION})"
    return (
        join_lookup(directed_pairs, baskets.item_counts(), "item")
        .filter(f"100 * together >= {link_percent} * baskets")
        .selectExpr("item AS id_article", "voisin", f"{weight} AS poids")
    )


def rank_by_popularity(history: DataFrame) -> DataFrame:
    """Return each article's buyer count (``nb_clients``) and popularity rank (``place``)."""
    buyer_counts = stage(
        history.groupBy("id_article").agg(count("*").alias("nb_clients"))
    )
    with_sort_key = buyer_counts.withColumn("most_first", -col("nb_clients"))
    return with_position(with_sort_key, ["most_first", "id_article"], "place").drop(
        "most_first"
    )


def popular_candidates(owned: DataFrame, chart: DataFrame, limit: int) -> DataFrame:
    """Return enough popular articles per buyer to leave ``limit`` after excluding purchases."""
    max_rank = f"nb_articles + {limit}"
    ranks = (
        owned.selectExpr(
            "*", f"explode(sequence(1, {max_rank}, {PLACES_PER_TASK})) AS first"
        )
        .repartition("id_client", "first")
        .withColumn("last", expr(f"least(first + {PLACES_PER_TASK} - 1, {max_rank})"))
        .selectExpr("id_client", "explode(sequence(first, last)) AS place")
    )
    return join_lookup(ranks, chart, "place").select(*USER_ITEM_KEY, "place")


def get_popular_unpurchased(
    history: DataFrame, chart: DataFrame, limit: int
) -> DataFrame:
    """Return each buyer's ``limit`` most popular unpurchased articles as ``populaires``.

    Most lists are filled from the top of the ``chart`` ranking, using one row per buyer. Only
    buyers who own nearly all of those articles need an anti-join against their full history.
    """
    top = chart.filter(col("place") <= LISTS_AT_TOP * limit)
    sorted_top = top.selectExpr(
        "sort_array(collect_list((place, id_article)))"
    ).scalar()
    owned = stage(
        history.alias("own")
        .join(
            broadcast(top.alias("top")),
            expr("own.id_article <=> top.id_article"),
            "left",
        )
        .groupBy("id_client", "place")
        .count()
        .groupBy("id_client")
        .agg(F.sum("count").alias("nb_articles"), collect_list("place").alias("places"))
    )
    has_enough_candidates = size("places") <= (LISTS_AT_TOP - 1) * limit
    unpurchased = f"slice(filter(top, entry -> NOT array_contains(places, entry.place)), 1, {limit})"
    from_top = (
        owned.filter(has_enough_candidates)
        .withColumn("top", sorted_top)
        .selectExpr("id_client", f"{unpurchased}.id_article AS populaires")
    )
    heavy_buyers = stage(owned.filter(~has_enough_candidates).drop("places"))
    if heavy_buyers.isEmpty():
        return from_top
    is_purchased = expr(
        " AND ".join(f"offer.{name} <=> own.{name}" for name in USER_ITEM_KEY)
    )
    purchased = join_lookup(
        history, heavy_buyers.select("id_client"), "id_client", "left_semi"
    )
    purchased = purchased.unionByName(history.filter("id_client IS NULL"))
    from_full_ranking = (
        popular_candidates(heavy_buyers, chart, limit)
        .alias("offer")
        .join(purchased.alias("own"), is_purchased, "left_anti")
        .withColumn(
            "rang", row_number().over(Window.partitionBy("id_client").orderBy("place"))
        )
        .filter(col("rang") <= limit)
        .groupBy("id_client")
        .agg(
            expr(
                "sort_array(collect_list((place, id_article))).id_article AS populaires"
            )
        )
    )
    return from_top.unionByName(from_full_ranking)


def get_top_unpurchased(
    history: DataFrame, links: DataFrame, fallback: DataFrame, limit: int
) -> DataFrame:
    """Return each buyer's ``limit`` highest-scoring unpurchased articles.

    A candidate's score is the positive sum of ``poids`` over ``links`` from purchased articles.
    Articles found only in ``fallback.populaires`` get a negative score, so they only pad the end
    of the list. Links are exploded into rows only after the history is partitioned by buyer.
    """
    link = struct("voisin", col("poids").cast("int").alias("poids"))
    neighbors = links.groupBy("id_article").agg(collect_list(link).alias("links"))
    neighbors = stage(
        neighbors.selectExpr("id_article", "links.voisin AS voisins", "links.poids")
    )
    buyer_counts = (
        history.groupBy("id_article").count().join(neighbors, "id_article", "left")
    )
    fanout = (
        buyer_counts.selectExpr(
            "sum(count * array_size(voisins)) / sum(count)"
        ).first()[0]
        or 0
    )
    purchased = join_lookup(history, neighbors, "id_article", "left").withColumn(
        "bought", lit(True)
    )
    combined = union_all(
        [purchased, fallback.withColumnRenamed("populaires", "voisins")]
    )
    partitioned = salted_partitions(
        combined, ["id_client"], ["id_article"], history, 1 + fanout
    )
    explode_expr = "posexplode(array(id_article) || coalesce(voisins, array())) AS (index, article)"
    exploded = partitioned.selectExpr("*", explode_expr).filter("bought OR index > 0")
    candidates = exploded.selectExpr(
        "id_client",
        "salt",
        "article AS id_article",
        "get(poids, index - 1) AS poids",
        "if(bought, NULL, index) AS place",
        "index = 0 AS bought",
    )
    is_top_k = ~col("bought") & (col("rang") <= limit)
    is_salted = col("salt").isNotNull()
    ranked = stage(
        _rank_candidates(candidates, "id_client", "salt").filter(is_top_k | is_salted)
    )
    merged = union_all(
        [
            ranked.filter(~is_salted),
            _rank_candidates(ranked.filter(is_salted), "id_client"),
        ]
    )
    return merged.filter(is_top_k).select(
        "id_client", "rang", "id_article", _score().alias("score")
    )


def _rank_candidates(candidates: DataFrame, *group_cols: str) -> DataFrame:
    """Sum weights per group and article, then rank by score (``rang``), purchased articles last."""
    rank_window = Window.partitionBy(*group_cols).orderBy(
        "bought", _score().desc(), "id_article"
    )
    return (
        candidates.groupBy(*group_cols, "id_article")
        .agg(
            F.sum("poids").alias("poids"),
            F.max("place").alias("place"),
            bool_or("bought").alias("bought"),
        )
        .withColumn("rang", row_number().over(rank_window))
    )


def _score() -> Column:
    return coalesce(col("poids") / MILLION, 1 / (col("place") + 1) - 1)


def recommend(
    warehouse: Warehouse, start: date = FORECAST_START, limit: int = 10
) -> DataFrame:
    """Publish recommendations from purchases before ``start`` and count hits on the holdout."""
    purchases = warehouse["purchases"]
    training = purchases.filter(col("date_achat") < start)
    history = stage(training.select(*USER_ITEM_KEY).distinct())
    baseline = stage(
        get_popular_unpurchased(history, stage(rank_by_popularity(history)), limit)
    )
    links = find_related_articles(article_baskets(training))
    warehouse.publish(
        replace={
            "recommendations": get_top_unpurchased(history, links, baseline, limit)
        }
    )

    holdout = (
        purchases.filter(col("date_achat") >= start).select(*USER_ITEM_KEY).distinct()
    )
    baseline = baseline.select("id_client", explode("populaires").alias("id_article"))
    baseline = baseline.withColumn("is_baseline", lit(True))
    hits = union_all([warehouse["recommendations"], baseline]).join(
        holdout, USER_ITEM_KEY, "left_semi"
    )
    hit_counts = hits.selectExpr(
        "count_if(is_baseline IS NULL) AS hits",
        "count(is_baseline) AS hits_of_popularity",
    )
    metrics = hit_counts.collect()[0].asDict()
    log.info("Recommendations bought from %s on: %s", start, metrics)
    warehouse.publish(notes={"recommendation_quality": metrics})
    return warehouse["recommendations"]


def run_article_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = FORECAST_START,
    limit: int = 10,
) -> DataFrame:
    """Recommend articles that each buyer has not bought yet."""
    with scope(spark):
        return recommend(open_warehouse(spark, data_dir, output), start, limit)
