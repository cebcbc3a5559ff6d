"""Impute missing catalogue attributes by predicting each article's season or product group."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    lower,
    month,
    regexp_extract_all,
    struct,
    upper,
)

from comptoir.operators.naive_bayes import predict_out_of_fold
from comptoir.plans.catalog import with_categories
from comptoir.sources.scratch import stage
from comptoir.sources.tables import Tables, open_tables

log = logging.getLogger(__name__)

# Canonical spellings of the catalogue seasons.
SEASONS = ("Printemps", "Été", "Automne", "Hiver")
# Cap on an article's total sales or token weight, so that a single best seller or very long
# name cannot dominate the feature distribution of its class.
FULL_EVIDENCE = 20
# Season and price band are weaker predictors of the product group than name tokens.
ATTRIBUTE_WEIGHT = 0.3


def predict_seasons(
    articles: DataFrame, purchases: DataFrame, full_evidence: int = FULL_EVIDENCE
) -> DataFrame:
    """Predict the season of each sold article from its sales per calendar month."""
    weight = f"double(m.count * least(1, {full_evidence} / ventes))"
    monthly_sales = (
        purchases.groupBy("id_article", month("date_achat").alias("month"))
        .count()
        .groupBy("id_article")
        .agg(
            collect_list(struct("month", "count")).alias("months"),
            F.sum("count").alias("ventes"),
        )
    )
    items = monthly_sales.join(articles, "id_article").select(
        col("id_article").alias("id"),
        "saison",
        array_intersect(array("saison"), lit(list(SEASONS))).alias("labels"),
        expr(
            f"transform(months, m -> struct(string(m.month) AS feature, {weight} AS weight))"
        ).alias("features"),
    )
    return _predict(items, "Season prediction").select(
        col("id").alias("id_article"),
        "saison",
        coalesce("label", lit(SEASONS[0])).alias("saison_prevue"),
    )


def suggest_groups(tables: Tables, full_evidence: int = FULL_EVIDENCE) -> DataFrame:
    """Predict each article's group from its name (excluding colour), season and price."""
    articles = tables["articles"]
    group_labels = (
        with_categories(articles.select("id_article"), tables)
        .groupBy("id_article")
        .agg(collect_set("categorie").alias("labels"))
    )
    terms = array_except(_tokenize("nom"), _tokenize("couleur"))
    weight = f"least(1, {full_evidence} / size(terms))"
    attribute_features = ", ".join(
        f"struct(concat_ws('', '{name}:', {value}) AS feature, {ATTRIBUTE_WEIGHT}D AS weight)"
        for name, value in (("saison", "lower(saison)"), ("prix", "floor(log2(prix))"))
    )
    items = (
        articles.withColumn("terms", terms)
        .join(group_labels, "id_article", "left")
        .selectExpr(
            "id_article AS id",
            "coalesce(labels, array()) AS labels",
            f"transform(terms, term -> struct(term AS feature, {weight} AS weight))"
            f" || array({attribute_features}) AS features",
        )
    )
    return _predict(items, "Group suggestion").selectExpr(
        "id AS id_article", "size(labels) AS nb_groupes", "label AS categorie_prevue"
    )


def _tokenize(column: str) -> Column:
    """Split text into case-folded tokens, uppercasing first so that ß and SS match."""
    case_folded = lower(upper(coalesce(column, lit(""))))
    return regexp_extract_all(case_folded, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _predict(items: DataFrame, task_name: str) -> DataFrame:
    """Add the predicted ``label`` and log the accuracy on held-out articles."""
    items = stage(items)
    predictions = stage(
        items.drop("features").join(predict_out_of_fold(items), "id", "left")
    )
    metrics = predictions.filter("size(labels) > 0").selectExpr(
        "count(*) AS articles",
        "avg(int(array_contains(labels, label) IS TRUE)) AS accuracy",
    )
    log.info("%s on held-out articles: %s", task_name, metrics.collect()[0].asDict())
    return predictions


def run_article_season_prediction(
    spark: SparkSession, data_dir: str, full_evidence: int = FULL_EVIDENCE
) -> DataFrame:
    """Propose a season for articles with a missing or misspelled one."""
    tables = open_tables(spark, data_dir)
    return predict_seasons(tables["articles"], tables["purchases"], full_evidence)


def run_article_group_suggestion(
    spark: SparkSession, data_dir: str, full_evidence: int = FULL_EVIDENCE
) -> DataFrame:
    """Suggest a group for each article, so that none is dropped from the category reports."""
    return suggest_groups(open_tables(spark, data_dir), full_evidence)
