"""Summary tables that are updated incrementally from point-of-sale (POS) messages."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from comptoir.functions.money import mean_amount, total
from comptoir.model import PURCHASES
from comptoir.operators.joins import join_lookup
from comptoir.operators.tables import union_all
from comptoir.plans import rfm
from comptoir.sources import feed as till
from comptoir.sources.ranges import AffectedRanges
from comptoir.sources.scratch import stage
from comptoir.sources.tables import Tables, open_warehouse
from comptoir.sources.warehouse import Warehouse

MID_YEAR_SCORING_DATE = date(2024, 7, 1)
BUYER_TOTALS = "buyer_totals"
PROCESSED_MESSAGES = "buyer_totals_messages"


@dataclass(frozen=True)
class SalesSummary:
    """An incrementally maintained aggregate of ``nb_ventes`` and ``ca_total`` by ``keys``.

    ``label`` adds the grouping columns to purchases. A ledger, range-partitioned by purchase id,
    stores each purchase's latest contribution, so an update reads only the affected ranges.
    Dimension changes, such as an article moving to another season, are not detected.
    """

    name: str
    keys: tuple[str, ...]
    label: Callable[[DataFrame, Tables], DataFrame]

    @property
    def ledger(self) -> str:
        return f"{self.name}_ledger"

    def initialise(self, warehouse: Warehouse) -> None:
        """Build the summary and ledger from stored purchases, unless the ledger already exists."""
        if self.ledger not in warehouse:
            purchases = warehouse[PURCHASES.name].withColumn(
                "id_message", lit(None).cast("long")
            )
            entries = self._entries(purchases, warehouse)
            ledger = AffectedRanges(warehouse, self.ledger, "id_transaction", entries)
            summary = self._sum(self._contributions(entries.withColumn("sign", lit(1))))
            warehouse.publish(
                {self.name: summary, self.ledger: ledger.replaced_by(entries)}
            )

    def apply(
        self,
        warehouse: Warehouse,
        changes: DataFrame,
        metadata: Mapping[str, Any] | None = None,
    ) -> None:
        """Retract each changed purchase's previous contribution and add its new one.

        A change is applied only if it is newer than any seen for its purchase, so messages may be
        split across runs, duplicated or delivered out of order.
        """
        ledger = AffectedRanges(warehouse, self.ledger, "id_transaction", changes)
        changed_keys = changes.select("id_transaction").distinct()
        existing_entries = join_lookup(
            ledger.rows, changed_keys, "id_transaction", "left_semi"
        )
        versions = [
            existing_entries.withColumn("seen", lit(True)),
            changes.select("id_transaction", "id_message"),
            self._entries(changes.filter("NOT removes"), warehouse),
        ]
        # Nulls sort first: id_message is null for initial rows, and counted is null for deletes.
        version = struct("id_message", "counted")
        updates = stage(
            union_all(versions)
            .groupBy("id_transaction")
            .agg(
                F.max(when(col("seen"), version)).alias("old"),
                F.max(version).alias("new"),
            )
            .filter("old.id_message IS DISTINCT FROM new.id_message")
        )

        def keep_latest(entries: DataFrame) -> DataFrame:
            latest = entries.groupBy("id_transaction").agg(F.max(version).alias("new"))
            return latest.select("id_transaction", "new.*")

        deltas = updates.selectExpr(
            "stack(2, -1, old.counted, 1, new.counted) AS (sign, counted)"
        )
        summary = self._sum(
            warehouse[self.name].unionByName(self._contributions(deltas))
        )
        entries = ledger.extended_by(
            updates.select("id_transaction", "new.*"), compact=keep_latest
        )
        warehouse.publish(
            replace={self.name: summary, self.ledger: entries}, notes=metadata
        )

    def _entries(self, purchases: DataFrame, tables: Tables) -> DataFrame:
        contribution = struct(*self.keys, "prix_total").alias("counted")
        return self.label(purchases, tables).select(
            "id_transaction", "id_message", contribution
        )

    def _contributions(self, entries: DataFrame) -> DataFrame:
        deltas = entries.filter("counted IS NOT NULL").select("sign", "counted.*")
        return deltas.selectExpr(
            *self.keys, "sign AS nb_ventes", "sign * prix_total AS ca_total"
        )

    def _sum(self, contributions: DataFrame) -> DataFrame:
        return (
            contributions.groupBy(*self.keys)
            .agg(
                F.sum("nb_ventes").alias("nb_ventes"),
                total("ca_total").alias("ca_total"),
            )
            .filter("nb_ventes > 0")
        )


def _with_season(purchases: DataFrame, tables: Tables) -> DataFrame:
    return join_lookup(
        purchases, tables["articles"].select("id_article", "saison"), "id_article"
    )


SEASON_SUMMARY = SalesSummary("season_sales", ("saison",), _with_season)


def update_season_sales(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Update the season sales summary and return it with the season view's schema."""
    SEASON_SUMMARY.initialise(warehouse)
    SEASON_SUMMARY.apply(
        warehouse,
        stage(
            till.to_change_records(till.with_rejection_reason(feed, known=warehouse))
        ),
    )
    return warehouse[SEASON_SUMMARY.name].select(
        "saison",
        "nb_ventes",
        col("ca_total").alias("chiffre_affaires"),
        mean_amount("ca_total", "nb_ventes").alias("panier_moyen"),
    )


def update_scores(warehouse: Warehouse, feed: DataFrame, as_of: date) -> DataFrame:
    """Add new sales to the stored per-buyer totals, then recompute all RFM scores from them.

    Only the first run scans the purchases table. Each message is counted exactly once across runs.
    """
    if BUYER_TOTALS not in warehouse:
        warehouse.publish(
            replace={BUYER_TOTALS: rfm.buyer_totals(warehouse[PURCHASES.name])}
        )
    sales = till.filter_valid_sales(feed).select(
        "id_message", "id_client", "date_achat", "prix_total"
    )
    sales = sales.distinct()
    if PROCESSED_MESSAGES in warehouse:
        sales = sales.join(warehouse[PROCESSED_MESSAGES], "id_message", "left_anti")
    staged = warehouse.draft(PROCESSED_MESSAGES, sales)
    totals = rfm.combine_totals(
        warehouse[BUYER_TOTALS].unionByName(rfm.buyer_totals(staged.rows))
    )
    warehouse.publish(
        replace={BUYER_TOTALS: totals}, append={PROCESSED_MESSAGES: staged}
    )
    scores = rfm.score_buyers(rfm.with_recency(warehouse[BUYER_TOTALS], as_of))
    return rfm.store_scores(warehouse, scores)


def run_season_sales_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply sales, corrections and cancellations to the materialized season view."""
    warehouse = open_warehouse(spark, data_dir, output)
    return update_season_sales(warehouse, warehouse["purchase_feed"])


def run_rfm_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = MID_YEAR_SCORING_DATE,
) -> DataFrame:
    """Rescore all buyers as of a later date from stored totals and new POS sales."""
    warehouse = open_warehouse(spark, data_dir, output)
    return update_scores(warehouse, warehouse["purchase_feed"], as_of)
