"""Customer segmentation by recency, frequency and monetary value (RFM).

Each measure is scored 1 to 5 by exact quintiles, and the total score determines the segment.
Ties in recency share the same score; ties in frequency and spend are broken by customer id.
"""

import hashlib
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    lit,
    make_date,
    posexplode,
    sequence,
    struct,
    year,
)

from comptoir.functions.money import to_cents, total
from comptoir.model import RFM_SCORES
from comptoir.operators.joins import join_lookup
from comptoir.operators.quantiles import quantile_edges
from comptoir.operators.ranking import (
    collect_as_literal,
    keys_at_positions,
    last_position_of_bin,
)
from comptoir.sources.scratch import stage
from comptoir.sources.tables import Tables, open_tables
from comptoir.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SCORING_DATE = date(2024, 1, 1)
QUINTILES = 5
MEASURES = ("recence", "frequence", "montant")
# Rank each measure by an integer column because high-precision decimals are slow to compare.
_RANK_COLUMNS = {"recence": "recence", "frequence": "frequence", "montant": "centimes"}

# Segment names and their minimum total scores.
SEGMENTS = (
    ("Champion", 13),
    ("Fidèle", 10),
    ("Potentiel", 7),
    ("À risque", 5),
    ("Inactif", 3),
)
NEW_BUYER = "Nouveau"
SCORED_PURCHASES_KEY = "scored_purchases"


class TiedQuintilesError(ValueError):
    """Raised in strict mode when tied values would leave a quintile empty."""


def get_segment(score: int) -> str:
    return next(name for name, min_score in SEGMENTS if score >= min_score)


def buyer_totals(purchases: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Compute each buyer's last purchase date, purchase count and total spend."""
    return purchases.groupBy("id_client", *by).agg(
        F.max("date_achat").alias("dernier_achat"),
        count("*").alias("frequence"),
        total("prix_total").alias("montant"),
    )


def combine_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial :func:`buyer_totals` aggregates into one row per buyer and ``by`` group."""
    return totals.groupBy("id_client", *by).agg(
        F.max("dernier_achat").alias("dernier_achat"),
        F.sum("frequence").alias("frequence"),
        total("montant").alias("montant"),
    )


def with_recency(totals: DataFrame, as_of: date | Column) -> DataFrame:
    """Replace the last purchase date with ``recence``: days until ``as_of``, negative if later."""
    recency = datediff(lit(as_of), "dernier_achat")
    return totals.withColumn("dernier_achat", recency).withColumnRenamed(
        "dernier_achat", "recence"
    )


def rfm_metrics(
    purchases: DataFrame,
    as_of: date = SCORING_DATE,
    others: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each buyer's recency, frequency and spend. Refunds are counted as purchases.

    ``others`` holds precomputed :func:`buyer_totals` for additional purchases to include.
    ``by`` lists extra grouping columns.
    """
    if others is None:
        return with_recency(buyer_totals(purchases, by), as_of)
    partial_totals = purchases.selectExpr(
        "id_client",
        *by,
        "date_achat AS dernier_achat",
        "1L AS frequence",
        "prix_total AS montant",
    )
    return with_recency(combine_totals(others.unionByName(partial_totals), by), as_of)


def buyer_reference_counts(metrics: DataFrame) -> DataFrame:
    """Return each buyer's purchase count from :func:`rfm_metrics` as ``n_records``."""
    return metrics.selectExpr("id_client", "frequence AS n_records")


def with_segment(
    metrics: DataFrame, exceeds_cut: Callable[[str, int], str]
) -> DataFrame:
    """Add the R, F and M scores, the total score and the segment.

    ``exceeds_cut(measure, index)`` returns a SQL predicate that is true when a buyer is above
    the measure's cut point between quintiles ``index + 1`` and ``index + 2``.
    """
    recency, frequency, spend = (
        " + ".join(
            f"int({exceeds_cut(measure, index)})" for index in range(QUINTILES - 1)
        )
        for measure in MEASURES
    )
    score_range = range(len(MEASURES), len(MEASURES) * QUINTILES + 1)
    labels = ", ".join(f"'{get_segment(score)}'" for score in score_range)
    return (
        metrics.selectExpr(
            "*",
            f"{QUINTILES} - ({recency}) AS score_r",
            f"1 + {frequency} AS score_f",
            f"1 + {spend} AS score_m",
        )
        .selectExpr("*", "score_r + score_f + score_m AS score_rfm")
        .selectExpr(
            "*", f"get(array({labels}), score_rfm - {score_range.start}) AS segment"
        )
    )


def score_buyers(
    metrics: DataFrame, by: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Score :func:`rfm_metrics` rows against the exact quintiles of their ``by`` group.

    To avoid a full ranking, find the four quintile cut points and count how many each buyer
    exceeds. With ``strict``, raise :class:`TiedQuintilesError` if the recency quintile edges,
    computed over all rows, contain duplicates.
    """
    metrics = stage(metrics.withColumn("centimes", to_cents("montant")))
    if strict:
        _require_distinct_edges(metrics)
    cuts = _quintile_cuts(metrics, by)
    if by:
        df = join_lookup(
            metrics, stage(cuts.select(*by, struct(*MEASURES).alias("cuts"))), by
        )
    else:
        df = metrics.withColumn("cuts", collect_as_literal(cuts))
    return with_segment(df, _exceeds_quintile_cut).drop("cuts", "centimes")


def _quintile_cuts(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the value and id of the last buyer in quintiles 1 to 4, per group and measure."""
    unpivoted = posexplode(array(*map(_RANK_COLUMNS.get, MEASURES))).alias(
        "measure", "value"
    )
    boundary_rows = keys_at_positions(
        metrics.select(*by, unpivoted, "id_client"),
        order_by=["value", "id_client"],
        positions=lambda n: [
            last_position_of_bin(k, n, QUINTILES) for k in range(1, QUINTILES)
        ],
        by=[*by, "measure"],
        fixed_groups=not by,
    )
    cut = "struct(value, id_client)"
    return boundary_rows.groupBy(*by).agg(
        *(
            expr(
                f"sort_array(collect_list(if(measure = {index}, {cut}, NULL))) AS {name}"
            )
            for index, name in enumerate(MEASURES)
        )
    )


def _exceeds_quintile_cut(measure: str, index: int) -> str:
    rank_col = _RANK_COLUMNS[measure]
    cut = f"get(cuts.{measure}, {index})"
    tie_breaker = "false" if measure == "recence" else f"id_client > {cut}.id_client"
    return f"if({rank_col} = {cut}.value, {tie_breaker}, {rank_col} > {cut}.value)"


def _require_distinct_edges(metrics: DataFrame) -> None:
    edges = quantile_edges(metrics, "recence", "id_client", QUINTILES)
    if len(set(edges)) < len(edges):
        formatted_edges = ", ".join(str(edge) for edge in edges)
        raise TiedQuintilesError(f"Recency quintile edges coincide: {formatted_edges}")


def rfm_segmentation(
    purchases: DataFrame,
    as_of: date = SCORING_DATE,
    strict: bool = False,
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Compute each buyer's RFM metrics, scores and segment.

    Pass precomputed :func:`rfm_metrics` for ``as_of`` to avoid rescanning the purchases.
    """
    if metrics is None:
        metrics = rfm_metrics(purchases, as_of)
    return score_buyers(metrics, strict=strict)


def customer_scores(
    tables: Tables, as_of: date = SCORING_DATE, metrics: DataFrame | None = None
) -> DataFrame:
    """Score only buyers present in ``customers``, preserving referential integrity.

    Pass precomputed :func:`rfm_metrics` for ``as_of`` to avoid rescanning the purchases.
    """
    if metrics is None:
        metrics = rfm_metrics(tables["purchases"], as_of)
    return score_buyers(metrics.join(tables["customers"], "id_client", "left_semi"))


def buyer_segments(purchases: DataFrame, as_of: date = SCORING_DATE) -> DataFrame:
    """Return each buyer's id and ``segment``."""
    return rfm_segmentation(purchases, as_of).select("id_client", "segment")


def report_segment_sizes(scores: DataFrame) -> dict[str, int]:
    """Log and return the number of buyers in each segment, largest first."""
    segment_counts = scores.groupBy("segment").count().collect()
    sizes = dict(sorted(segment_counts, key=lambda row: (-row["count"], row.segment)))
    log.info("Buyers per segment: %s", sizes)
    return sizes


def build_score_lineage(purchases: DataFrame) -> dict[str, str]:
    """Build lineage metadata for published scores by hashing the purchases' input file paths."""
    files = "\n".join(sorted(purchases.inputFiles()))
    return {SCORED_PURCHASES_KEY: hashlib.sha256(files.encode()).hexdigest()}


def store_scores(
    warehouse: Warehouse, scores: DataFrame, of: DataFrame | None = None
) -> DataFrame:
    """Atomically overwrite ``rfm_scores`` and return the stored table.

    The dashboard uses the scores only while their source, ``of``, is the current purchases table.
    """
    lineage = {SCORED_PURCHASES_KEY: None} if of is None else build_score_lineage(of)
    warehouse.publish(
        replace={RFM_SCORES.name: scores.select(*RFM_SCORES.columns)}, notes=lineage
    )
    return warehouse[RFM_SCORES.name]


def current_segments(tables: Tables) -> DataFrame:
    """Return each buyer's stored segment, recomputing if the scores are missing or stale."""
    if RFM_SCORES.name in tables and _has_current_scores(tables):
        return tables[RFM_SCORES.name].select("id_client", "segment")
    return buyer_segments(tables["purchases"])


def _has_current_scores(tables: Tables) -> bool:
    """Check score freshness. Scores supplied alongside the purchases are assumed current."""
    if not isinstance(tables, Warehouse):
        return True
    if tables.is_published("purchases") or tables.is_published(RFM_SCORES.name):
        return build_score_lineage(tables["purchases"]).items() <= tables.notes.items()
    return _has_current_scores(tables.base)


def rfm_by_country(
    purchases: DataFrame, customers: DataFrame, as_of: date = SCORING_DATE
) -> DataFrame:
    """Score known buyers against the quintiles of their own country."""
    metrics = rfm_metrics(purchases, as_of).join(
        customers.select("id_client", "pays"), "id_client"
    )
    return score_buyers(metrics, by=["pays"]).select(
        "id_client", "pays", *RFM_SCORES.columns[1:]
    )


def segment_migration(
    purchases: DataFrame, first_year: int = 2021, last_year: int = 2024
) -> DataFrame:
    """Count buyers per segment transition between consecutive years.

    Each year is scored as of January 1 using earlier purchases. All years share a single scan.
    """
    history = purchases.filter(col("date_achat") < date(last_year, 1, 1))
    first_scoring_year = greatest(year("date_achat") + 1, lit(first_year)).alias("des")
    yearly_totals = buyer_totals(history, by=[first_scoring_year]).withColumn(
        "annee", explode(sequence("des", lit(last_year)))
    )
    scoring_date = make_date("annee", lit(1), lit(1))
    metrics = with_recency(combine_totals(yearly_totals, by=["annee"]), scoring_date)
    previous = lag("segment", 1, NEW_BUYER).over(
        Window.partitionBy("id_client").orderBy("annee")
    )
    return (
        score_buyers(metrics, by=["annee"])
        .select(
            "annee",
            previous.alias("segment_avant"),
            col("segment").alias("segment_apres"),
        )
        .filter(col("annee") > first_year)
        .groupBy("annee", "segment_avant", "segment_apres")
        .agg(count("*").alias("nb_clients"))
    )


def run_rfm_metrics(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Compute each buyer's recency, frequency and spend."""
    return rfm_metrics(open_tables(spark, data_dir)["purchases"], as_of)


def run_rfm_segmentation(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE, strict: bool = False
) -> DataFrame:
    """Score each buyer by exact quintiles and assign a segment."""
    scores = rfm_segmentation(open_tables(spark, data_dir)["purchases"], as_of, strict)
    report_segment_sizes(scores)
    return scores


def run_rfm_by_country(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Score buyers against per-country quintiles, for all countries in one run."""
    tables = open_tables(spark, data_dir)
    return rfm_by_country(tables["purchases"], tables["customers"], as_of)


def run_segment_migration(
    spark: SparkSession, data_dir: str, first_year: int = 2021, last_year: int = 2024
) -> DataFrame:
    """Count year-over-year segment transitions."""
    return segment_migration(
        open_tables(spark, data_dir)["purchases"], first_year, last_year
    )
