"""The main job: rebuild the database from CSV, enrich it with weather data and store RFM scores.

The job publishes twice, once after the load and once after scoring. If it stops in between,
rerun it to resume: the load is skipped when the input is unchanged.
"""

import logging
from dataclasses import dataclass, field
from datetime import date
from operator import call

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, nullifzero, zeroifnull

from comptoir.jobs.database import (
    AWAITING_SCORES,
    get_load_counts,
    register_database,
    register_tables,
)
from comptoir.jobs.load import load_all_or_nothing, load_with_quarantine
from comptoir.model import SOURCE_TABLES, PURCHASES, RFM_SCORES, TABLES
from comptoir.operators.constraints import record_error
from comptoir.plans import rfm
from comptoir.plans.reports import top_spenders
from comptoir.plans.weather import (
    home_temperatures,
    report_preview,
    with_month_temperature,
)
from comptoir.session import run_concurrently
from comptoir.sources import csv_files
from comptoir.sources.scratch import stage
from comptoir.sources.tables import open_warehouse
from comptoir.sources.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)

TEMPERATURES = "monthly_temperatures"
WEATHER_VIEW = "purchases_with_weather"
HOME_COUNTRY = "France"
TOP_CUSTOMERS = 5


@dataclass(frozen=True)
class RefreshReport:
    """Summary of a refresh run. Fields after ``published`` are empty if it ended before scoring."""

    warehouse: Warehouse
    published: bool
    rows_loaded: dict[str, int] = field(default_factory=dict)
    used_fallback_weather: bool | None = None
    preview: list[Row] = field(default_factory=list)
    segment_sizes: dict[str, int] = field(default_factory=dict)
    top_customers: list[Row] = field(default_factory=list)

    def ranked_scores(self) -> DataFrame:
        """Return the stored scores, with ``rang_france`` set for the top customers."""
        top_ids = lit([row.id_client for row in self.top_customers]).cast(
            "array<bigint>"
        )
        rank = nullifzero(array_position(top_ids, col("id_client"))).cast("int")
        return self.warehouse[RFM_SCORES.name].withColumn("rang_france", rank)


def refresh_from_csv(
    spark: SparkSession,
    csv_dir: str,
    weather: DataFrame,
    output: str,
    as_of: date = rfm.SCORING_DATE,
    stop_after_load: bool = False,
) -> RefreshReport:
    """Rebuild the warehouse at ``output`` from five CSV inputs that must be fully valid.

    ``weather`` holds the landed weather responses. With ``stop_after_load`` the run ends once
    the tables are published, and the next call resumes from there.
    """
    warehouse = Warehouse(spark, output)
    paths = csv_files.find_inputs(spark, csv_dir)
    fingerprint = csv_files.fingerprint(spark, list(paths.values())) if paths else None
    metrics, audit_counts = None, {}
    if fingerprint is not None and warehouse.notes.get(AWAITING_SCORES) == fingerprint:
        log.info(
            "The files in %s are loaded already; resuming with the scores", csv_dir
        )
        register_database(warehouse)
    else:

        def stage_csv(name: str) -> tuple[str, StagedWrite]:
            return name, warehouse.draft(
                name, csv_files.read_csv(spark, paths[name], TABLES[name])
            )

        staged_writes = dict(run_concurrently(spark, stage_csv, paths))
        if PURCHASES.name in staged_writes:
            metrics, audit_counts[PURCHASES.name] = _aggregate_buyer_metrics(
                staged_writes[PURCHASES.name].rows, as_of
            )
        published, _ = load_all_or_nothing(
            warehouse, staged_writes, fingerprint, audit_counts
        )
        if not published:
            return RefreshReport(warehouse, published=False)
    if stop_after_load:
        return RefreshReport(warehouse, published=True)
    return _enrich_and_score(warehouse, weather, as_of, metrics)


def refresh_from_delivery(
    warehouse: Warehouse,
    lines: DataFrame,
    weather: DataFrame,
    as_of: date = rfm.SCORING_DATE,
) -> RefreshReport:
    """Rebuild the warehouse from a raw delivery, quarantining invalid records."""
    load_with_quarantine(warehouse, lines)
    return _enrich_and_score(warehouse, weather, as_of)


def _aggregate_buyer_metrics(
    purchases: DataFrame, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Compute buyer metrics and audit counts in a single pass over the parsed purchases.

    The metrics are only valid if the audit passes: with no invalid records, grouping by
    ``has_fault`` yields one row per buyer.
    """
    flagged = purchases.withColumn("has_fault", record_error(PURCHASES).isNotNull())
    metrics = stage(rfm.rfm_metrics(flagged, as_of, by=["has_fault"]))
    audit_counts = metrics.selectExpr(
        "id_client", "has_fault", "frequence AS n_records"
    )
    return metrics.drop("has_fault"), audit_counts


def _enrich_and_score(
    warehouse: Warehouse,
    weather: DataFrame,
    as_of: date,
    metrics: DataFrame | None = None,
) -> RefreshReport:
    purchases = warehouse["purchases"]

    def stage_temperatures() -> tuple[StagedWrite, bool]:
        monthly_temperatures, is_fallback = home_temperatures(weather)
        return warehouse.draft(TEMPERATURES, monthly_temperatures), is_fallback

    def stage_scores() -> StagedWrite:
        buyer_scores = rfm.rfm_segmentation(purchases, as_of, False, metrics)
        return warehouse.draft(
            RFM_SCORES.name, buyer_scores.select(*RFM_SCORES.columns)
        )

    steps = (stage_temperatures, stage_scores)
    (temperatures, used_fallback), scores = run_concurrently(
        warehouse.spark, call, steps
    )
    warehouse.publish(
        replace={TEMPERATURES: temperatures, RFM_SCORES.name: scores},
        notes={AWAITING_SCORES: None, **rfm.build_score_lineage(purchases)},
    )
    temperatures, scores = warehouse[TEMPERATURES], warehouse[RFM_SCORES.name]
    register_tables(warehouse, [TEMPERATURES, RFM_SCORES.name])
    # Use a view: materializing this would duplicate the largest table to add one column.
    with_month_temperature(purchases, temperatures).createOrReplaceTempView(
        WEATHER_VIEW
    )

    # Reuse the purchase counts from scoring to avoid another scan.
    other_tables = [table for table in SOURCE_TABLES if table is not PURCHASES]
    n_purchases = scores.agg(lit(PURCHASES.name), zeroifnull(F.sum("frequence")))
    row_counts = (
        get_load_counts(warehouse, other_tables)
        .select("entity", "n_rows")
        .union(n_purchases)
    )
    spend = scores.selectExpr(
        "id_client", "montant AS depense_totale", "frequence AS nb_achats"
    )
    top_customers = top_spenders(
        spend, warehouse["customers"], HOME_COUNTRY, TOP_CUSTOMERS
    )
    summaries = {
        "rows_loaded": lambda: dict(row_counts.collect()),
        "preview": lambda: report_preview(purchases, temperatures),
        "segment_sizes": lambda: rfm.report_segment_sizes(scores),
        "top_customers": top_customers.collect,
    }
    results = run_concurrently(
        warehouse.spark, lambda name: (name, summaries[name]()), summaries
    )
    report = RefreshReport(
        warehouse, True, used_fallback_weather=used_fallback, **dict(results)
    )
    log.info("Rows loaded: %s", report.rows_loaded)
    for rank, row in enumerate(report.top_customers, start=1):
        log.info(
            "%s no. %d: customer %d, %s €",
            row.pays,
            rank,
            row.id_client,
            row.depense_totale,
        )
    return report


def run_delivery_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = rfm.SCORING_DATE,
) -> DataFrame:
    """Run the main job on a raw delivery and return the stored scores."""
    warehouse = open_warehouse(spark, data_dir, output)
    refresh_from_delivery(
        warehouse, warehouse["csv_lines"], warehouse["weather_responses"], as_of
    )
    return warehouse[RFM_SCORES.name]
