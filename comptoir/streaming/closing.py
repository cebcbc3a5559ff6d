"""Daily revenue close, with late-arriving sales recorded as adjustments."""

from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    unix_micros,
    zeroifnull,
)

from comptoir.functions.dates import utc_day
from comptoir.functions.money import amount_or_zero, total
from comptoir.model import PURCHASE_ARRIVALS, PURCHASE_FEED
from comptoir.operators.joins import with_exists_flag
from comptoir.operators.tables import union_all
from comptoir.sources.feed import filter_valid_sales
from comptoir.sources.ranges import AffectedRanges
from comptoir.sources.scratch import stage
from comptoir.sources.tables import open_warehouse
from comptoir.streaming.job import FeedJob

OPEN_DAYS = "open_days"
CLOSED_DAYS = "closed_days"
BOOKED = "booked_sales"
ADJUSTMENTS = "revenue_adjustments"
FIRST_OPEN_DAY = "first_open_day"


class DailyClose(FeedJob):
    """Books a sale on its purchase date if it first arrives within ``lateness_days`` of that date.

    Later sales become adjustments. Lateness depends on each sale's own arrival time, so results
    are independent of batch boundaries as long as batches are in arrival order. A day is finalized
    once a message exceeds the allowed lateness by both the POS clock and the receiver clock, so
    clock skew on one side cannot close a day early.

    The working state is one row per open day. A Spark watermark would silently drop late sales, so
    sales are instead deduplicated against the two output tables, reading only the affected ranges.
    """

    name = "daily_close"
    source = PURCHASE_ARRIVALS
    lateness_days = 3

    def arrival_order(self) -> Column:
        return unix_micros("arrived_at")

    def transform(self, feed: DataFrame) -> DataFrame:
        return filter_valid_sales(feed)

    def publish(self, batch: DataFrame, notes: dict[str, Any]) -> None:
        warehouse = self.warehouse
        previous_cutoff = lit(
            warehouse.notes.get(FIRST_OPEN_DAY, date.min.isoformat())
        ).cast("date")

        def get_first_open_day(timestamp: Column) -> Column:
            return greatest(previous_cutoff, utc_day(timestamp) - self.lateness_days)

        batch_time = F.max(least("arrived_at", "sent_at"))
        new_cutoff = batch.agg(get_first_open_day(batch_time).cast("string")).collect()[
            0
        ][0]

        first_arrival = min_by(
            struct(*batch.columns), struct("arrived_at", "id_arrival")
        )
        sales = (
            batch.groupBy("id_message")
            .agg(first_arrival.alias("first"))
            .select("first.*")
        )
        booked, adjustments = (
            AffectedRanges(warehouse, name, "id_message", batch)
            for name in (BOOKED, ADJUSTMENTS)
        )
        existing_sales = booked.rows.unionByName(adjustments.rows)
        sales = with_exists_flag(
            sales, existing_sales, "id_message", "repeated", keys_from=batch
        )
        sales = stage(sales.filter("NOT repeated").drop("repeated"))
        is_late = col("date_achat") < get_first_open_day(col("arrived_at"))

        delta = _to_daily_measures(sales.filter(~is_late))
        daily_totals = (
            warehouse.table_or_empty(OPEN_DAYS, delta.schema)
            .unionByName(delta)
            .groupBy("jour")
            .agg(
                F.sum("nb_ventes").alias("nb_ventes"),
                total("ca_total").alias("ca_total"),
            )
        )
        is_closed = col("jour") < lit(new_cutoff).cast("date")
        closed_days = warehouse.table_or_empty(CLOSED_DAYS, daily_totals.schema)
        warehouse.publish(
            replace={
                OPEN_DAYS: daily_totals.filter(~is_closed),
                CLOSED_DAYS: closed_days.unionByName(
                    daily_totals.filter(is_closed)
                ).hint("rebalance"),
                BOOKED: booked.extended_by(sales.filter(~is_late)),
                ADJUSTMENTS: adjustments.extended_by(sales.filter(is_late)),
            },
            notes={**notes, FIRST_OPEN_DAY: new_cutoff},
        )

    def result(self) -> DataFrame:
        """Return each day's closed flag, on-time sales totals and late adjustments."""
        warehouse = self.warehouse
        adjustments = _to_daily_measures(warehouse[ADJUSTMENTS]).toDF(
            "jour", "nb_ajustements", "ca_ajustements"
        )
        first_open_day = lit(warehouse.notes[FIRST_OPEN_DAY]).cast("date")
        return (
            union_all([warehouse[CLOSED_DAYS], warehouse[OPEN_DAYS], adjustments])
            .groupBy("jour", (col("jour") < first_open_day).alias("cloture"))
            .agg(
                zeroifnull(F.sum("nb_ventes")).alias("nb_ventes"),
                amount_or_zero(total("ca_total")).alias("ca_total"),
                zeroifnull(F.sum("nb_ajustements")).alias("nb_ajustements"),
                amount_or_zero(total("ca_ajustements")).alias("ca_ajustements"),
            )
        )


def _to_daily_measures(sales: DataFrame) -> DataFrame:
    return sales.selectExpr(
        "date_achat AS jour", "1L AS nb_ventes", "prix_total AS ca_total"
    )


def run_stream_daily_close(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Close each day's revenue after the allowed lateness and book late sales as adjustments."""
    warehouse = open_warehouse(spark, data_dir, output)
    if PURCHASE_ARRIVALS.name in warehouse:
        return DailyClose(warehouse).replay(warehouse[PURCHASE_ARRIVALS.name])
    # Without an arrival log, use the send time as the arrival time.
    arrival_exprs = ("id_message AS id_arrival", "sent_at AS arrived_at")
    return DailyClose(warehouse).replay(
        warehouse[PURCHASE_FEED.name].selectExpr(*arrival_exprs, "*")
    )
