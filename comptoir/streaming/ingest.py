"""Streaming validation and exactly-once ingestion of point-of-sale (POS) sales."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from comptoir.model import PURCHASES
from comptoir.sources import feed as till
from comptoir.sources.ranges import AffectedRanges
from comptoir.sources.scratch import stage
from comptoir.streaming.job import FeedJob, replay_feed


class PurchaseIngest(FeedJob):
    """Appends valid sales to ``accepted_sales``, and others to ``rejected_sales`` with a reason."""

    name = "accepted_sales"
    rejects = "rejected_sales"

    def transform(self, feed: DataFrame) -> DataFrame:
        return till.filter_sales(feed).dropDuplicates(["id_message"])

    def publish(self, batch: DataFrame, notes: dict[str, Any]) -> None:
        validated = stage(till.with_rejection_reason(batch, known=self.warehouse))
        accepted = validated.filter("reason IS NULL").select(
            "id_message", *PURCHASES.columns
        )
        rejected = validated.filter("reason IS NOT NULL")
        tables = {
            name: AffectedRanges(self.warehouse, name, "id_message", sales).extended_by(
                sales
            )
            for name, sales in ((self.name, accepted), (self.rejects, rejected))
        }
        self.warehouse.publish(replace=tables, notes=notes)

    def result(self) -> DataFrame:
        return self.warehouse[self.name]


def run_stream_purchase_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate streaming POS sales and append each exactly once, across restarts."""
    return replay_feed(PurchaseIngest, spark, data_dir, output)
