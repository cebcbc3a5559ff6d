"""Approximate aggregations using sketches and sampling, for when exact ones are too expensive.

Sketches are fixed-size and mergeable, so no task has to hold all the rows of a large group.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    substring_index,
    xxhash64,
    year,
)

from comptoir.functions.dates import month_label, month_number
from comptoir.operators.joins import join_lookup
from comptoir.operators.ranking import collect_as_literal, keys_at_positions
from comptoir.plans import rfm
from comptoir.plans.catalog import with_categories
from comptoir.sources.scratch import stage
from comptoir.sources.tables import Tables, open_tables, open_warehouse

# 2^14 HyperLogLog (HLL) registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (25, 50, 75, 90, 99)


def monthly_buyer_sketches(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Count purchases and build an HLL sketch of buyers per country and month."""
    month = month_number("date_achat").alias("mois")
    sales = purchases.select("id_transaction", "id_client", month)
    return (
        join_lookup(sales, customers.select("id_client", "pays"), "id_client")
        .groupBy("pays", "mois")
        .agg(
            count("*").alias("nb_ventes"),
            hll_sketch_agg("id_client", SKETCH_LOG_SIZE).alias("clients"),
        )
        .withColumn("mois", month_label(col("mois")))
    )


def active_buyers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct buyers per country by month, year and 'all'."""
    periods = array("mois", substring_index("mois", "-", 1), lit("all"))
    return (
        sketches.withColumn("periode", explode(periods))
        .groupBy("pays", "periode")
        .agg(
            F.sum("nb_ventes").alias("nb_ventes"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("nb_clients"),
        )
    )


def category_overlap(tables: Tables) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for each category pair.

    Pairs are built from one sketch per category, so their cost is independent of purchase volume.
    """
    sales = tables["purchases"].select("id_transaction", "id_client", "id_article")
    sketches = stage(
        with_categories(sales, tables)
        .groupBy("categorie")
        .agg(hll_sketch_agg("id_client", SKETCH_LOG_SIZE).alias("clients"))
    )
    category_names = sketches.agg(collect_list("categorie")).scalar()
    pairs = (
        sketches.select(
            col("categorie").alias("categorie_a"), category_names.alias("names")
        )
        .selectExpr(
            "categorie_a", "explode(filter(names, b -> b > categorie_a)) AS categorie_b"
        )
        .join(sketches.toDF("categorie_a", "a"), "categorie_a")
        .join(sketches.toDF("categorie_b", "b"), "categorie_b")
        .selectExpr(
            "categorie_a",
            "categorie_b",
            "hll_sketch_estimate(a) AS nb_a",
            "hll_sketch_estimate(b) AS nb_b",
            "hll_sketch_estimate(hll_union(a, b)) AS nb_union",
        )
    )
    overlap_sql = "greatest(0, least(nb_a + nb_b - nb_union, nb_a, nb_b, nb_union))"
    return pairs.selectExpr(
        "categorie_a", "categorie_b", f"{overlap_sql} AS nb_communs", "nb_union"
    )


def amount_percentiles(purchases: DataFrame) -> DataFrame:
    """Estimate line amount percentiles per channel and year, without interpolation."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    summaries = purchases.groupBy("canal", year("date_achat").alias("annee")).agg(
        lit(list(PERCENTILES)).alias("centile"),
        count("*").alias("nb_ventes"),
        percentile_approx("prix_total", probabilities, QUANTILE_ACCURACY).alias(
            "valeur"
        ),
    )
    return summaries.select(
        "canal", "annee", "nb_ventes", inline(arrays_zip("centile", "valeur"))
    ).select("canal", "annee", "centile", "nb_ventes", "valeur")


def best_sellers(purchases: DataFrame, one_in: int = 500) -> DataFrame:
    """Find heavy hitters: articles with at least a ``1 / one_in`` share of a year's purchases.

    There are no false negatives, and no false positives below half that share. The sketch is sized
    for an error under a quarter of the share, and the threshold is midway between the two bounds.
    """
    sketch = expr(f"approx_top_k(id_article, {2 * one_in}, {16 * one_in})")
    return (
        purchases.groupBy(year("date_achat").alias("annee"))
        .agg(sketch.alias("frequents"), count("*").alias("nb_ventes_annee"))
        .select(
            "annee",
            inline("frequents").alias("id_article", "nb_ventes"),
            "nb_ventes_annee",
        )
        .filter(4 * one_in * col("nb_ventes") >= 3 * col("nb_ventes_annee"))
    )


def rfm_cut_points(metrics: DataFrame) -> DataFrame:
    """Return a single row with the four approximate quintile cut points of each RFM measure."""
    probabilities = [k / rfm.QUINTILES for k in range(1, rfm.QUINTILES)]
    return metrics.agg(
        *(
            percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(name)
            for name in rfm.MEASURES
        )
    )


def score_with_cut_points(metrics: DataFrame, cut_points: DataFrame) -> DataFrame:
    """Score new or existing buyers against stored cut points. Equal values get the same score."""
    df = metrics.withColumn("cuts", collect_as_literal(cut_points))
    return rfm.with_segment(df, lambda name, k: f"{name} > get(cuts.{name}, {k})").drop(
        "cuts"
    )


def stratified_sample(
    purchases: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of the ``n`` purchases in each channel and year.

    Each purchase id is hashed with the seed, and the rows with the lowest hashes are selected.
    Only the cutoff for each stratum has to be computed; sampling is then a filter.
    ``poids`` is the sampling weight: the number of purchases each sampled row represents.
    """
    strata_cols = ["canal", "annee"]
    sort_cols = ["tirage", "id_transaction"]
    hashed = purchases.withColumns(
        {"annee": year("date_achat"), "tirage": xxhash64(lit(seed), "id_transaction")}
    )
    cutoff_keys = keys_at_positions(
        hashed, sort_cols, lambda n: [ceil(n / one_in)], by=strata_cols
    )
    size = col("group_size")
    cutoffs = cutoff_keys.select(
        *strata_cols,
        struct(*sort_cols).alias("dernier"),
        (size / ceil(size / one_in)).alias("poids"),
    )
    return (
        join_lookup(hashed, cutoffs, strata_cols)
        .filter(struct(*sort_cols) <= col("dernier"))
        .select(*purchases.columns, "poids")
    )


def run_approx_active_buyers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per country and period from stored monthly sketches."""
    warehouse = open_warehouse(spark, data_dir, output)
    sketches = monthly_buyer_sketches(warehouse["purchases"], warehouse["customers"])
    warehouse.publish(replace={"buyer_sketches": sketches})
    return active_buyers(warehouse["buyer_sketches"])


def run_approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories."""
    return category_overlap(open_tables(spark, data_dir))


def run_approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the line amount per channel and year."""
    return amount_percentiles(open_tables(spark, data_dir)["purchases"])


def run_approx_best_sellers(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Find each year's most frequently purchased articles using an approximate top-k sketch."""
    return best_sellers(open_tables(spark, data_dir)["purchases"], one_in)


def run_approx_rfm_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = rfm.SCORING_DATE,
) -> DataFrame:
    """Score buyers against approximate quintile cut points, stored for scoring new buyers."""
    warehouse = open_warehouse(spark, data_dir, output)
    metrics = stage(rfm.rfm_metrics(warehouse["purchases"], as_of))
    warehouse.publish(replace={"rfm_cut_points": rfm_cut_points(metrics)})
    return score_with_cut_points(metrics, warehouse["rfm_cut_points"])


def run_stratified_sales_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Randomly sample purchases, stratified by channel and year, and add sampling weights."""
    return stratified_sample(open_tables(spark, data_dir)["purchases"], one_in, seed)
