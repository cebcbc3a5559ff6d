"""Incremental revenue aggregates over the POS stream. Each batch adds a delta to stored totals."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds, trunc, unix_seconds, window

from comptoir.functions.dates import month_label, month_number
from comptoir.functions.money import mean_amount, total
from comptoir.jobs.incremental import SalesSummary
from comptoir.operators.joins import join_lookup
from comptoir.operators.tables import union_all
from comptoir.plans.catalog import article_totals
from comptoir.plans.reports import season_group_sales
from comptoir.sources import feed as till
from comptoir.sources.ranges import AffectedRanges
from comptoir.sources.scratch import stage
from comptoir.sources.warehouse import Warehouse
from comptoir.streaming.job import FeedJob, replay_feed


class MonthlyRevenue(FeedJob):
    """Maintains sales per month and channel by applying streamed changes to stored purchases."""

    name = "monthly_channel_revenue"
    summary = SalesSummary(
        name,
        keys=("mois", "canal"),
        label=lambda purchases, _: purchases.withColumn(
            "mois", trunc("date_achat", "month")
        ),
    )

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.summary.initialise(warehouse)

    def transform(self, feed: DataFrame) -> DataFrame:
        return till.to_change_records(till.with_rejection_reason(feed))

    def publish(self, batch: DataFrame, notes: dict[str, Any]) -> None:
        self.summary.apply(self.warehouse, batch, notes)

    def result(self) -> DataFrame:
        return self.warehouse[self.name].withColumn(
            "mois", month_label(month_number("mois"))
        )


class CategoryRevenue(FeedJob):
    """Aggregates streamed sales by season and category."""

    name = "live_category_revenue"

    def publish(self, batch: DataFrame, notes: dict[str, Any]) -> None:
        delta = (
            season_group_sales(self.warehouse, article_totals(batch))
            .filter("saison IS NOT NULL")
            .withColumnRenamed("nom_group", "categorie")
        )
        totals = (
            self.warehouse.table_or_empty(self.name, delta.schema)
            .unionByName(delta)
            .groupBy("saison", "categorie")
            .agg(
                F.sum("nb_ventes").alias("nb_ventes"),
                total("ca_total").alias("ca_total"),
            )
        )
        self.warehouse.publish(replace={self.name: totals}, notes=notes)

    def result(self) -> DataFrame:
        return self.warehouse[self.name]


class SlidingKpis(FeedJob):
    """Computes sales, revenue and exact distinct buyer counts over sliding ``sent_at`` windows.

    Each window's buyers are stored as table rows rather than as a set in a single task. A batch
    reads only the affected window ranges and counts the buyers not yet seen in each window.
    """

    name = "sliding_kpis"
    buyers = "sliding_kpis_buyers"
    length, step = "24 hours", "6 hours"

    def publish(self, batch: DataFrame, notes: dict[str, Any]) -> None:
        window_start = unix_seconds(window("sent_at", self.length, self.step)["start"])
        sales = batch.select(window_start.alias("debut"), "id_client", "prix_total")
        batch_buyers = sales.select("debut", "id_client").distinct()
        window_ranges = AffectedRanges(
            self.warehouse, self.buyers, "debut", sales.drop("prix_total")
        )
        existing_buyers = join_lookup(
            window_ranges.rows,
            batch_buyers.select("debut").distinct(),
            "debut",
            "left_semi",
        )
        new_buyers = stage(
            batch_buyers.join(existing_buyers, ["debut", "id_client"], "left_anti")
        )
        delta = union_all(
            [
                sales.selectExpr("debut", "1L AS nb_ventes", "prix_total AS ca_total"),
                new_buyers.selectExpr("debut", "1L AS nb_clients"),
            ]
        ).withColumn("debut", timestamp_seconds("debut"))
        totals = (
            self.warehouse.table_or_empty(self.name, delta.schema)
            .select(*delta.columns)
            .unionByName(delta)
            .groupBy("debut")
            .agg(
                F.sum("nb_ventes").alias("nb_ventes"),
                total("ca_total").alias("ca_total"),
                F.sum("nb_clients").alias("nb_clients"),
            )
            .withColumn("panier_moyen", mean_amount("ca_total", "nb_ventes"))
        )
        tables = {self.name: totals, self.buyers: window_ranges.extended_by(new_buyers)}
        self.warehouse.publish(replace=tables, notes=notes)

    def result(self) -> DataFrame:
        return self.warehouse[self.name]


def run_stream_monthly_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update monthly revenue per channel as sales, corrections and cancellations arrive."""
    return replay_feed(MonthlyRevenue, spark, data_dir, output)


def run_stream_category_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join streaming sales to the catalogue and aggregate revenue by season and category."""
    return replay_feed(CategoryRevenue, spark, data_dir, output)


def run_stream_sliding_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute revenue, buyers and mean line amount over sliding 24-hour windows of the stream."""
    return replay_feed(SlidingKpis, spark, data_dir, output)
