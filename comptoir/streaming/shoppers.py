"""Per-buyer RFM metrics and sessionization over the point-of-sale (POS) stream."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    floor,
    greatest,
    least,
    lit,
    timestamp_micros,
    zeroifnull,
)

from comptoir.functions.dates import SECONDS_PER_DAY
from comptoir.functions.money import AMOUNT_TYPE, amount_or_zero, total
from comptoir.jobs.incremental import MID_YEAR_SCORING_DATE
from comptoir.operators.joins import join_lookup
from comptoir.operators.tables import latest_per_key
from comptoir.plans.reports import HIGH_SPEND_THRESHOLD
from comptoir.plans.rfm import buyer_totals
from comptoir.sources.ranges import AffectedRanges
from comptoir.sources.scratch import stage
from comptoir.sources.warehouse import Warehouse
from comptoir.streaming.job import FeedJob, replay_feed, deduplicate_sales

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
_BUYER_DAY_KEY = ["id_client", "jour"]


class RfmMetrics(FeedJob):
    """Maintains recency, frequency and spend per streamed buyer, including historical purchases.

    Streamed totals are kept in Spark's state store; each batch appends the buyers it updated.
    """

    name = "live_rfm_metrics"
    baseline = "live_rfm_baseline"
    output_mode = "update"
    as_of = MID_YEAR_SCORING_DATE

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        if self.baseline not in warehouse:
            warehouse.publish(
                replace={self.baseline: buyer_totals(warehouse["purchases"])}
            )

    def transform(self, feed: DataFrame) -> DataFrame:
        return buyer_totals(deduplicate_sales(feed))

    def publish(self, batch: DataFrame, notes: dict[str, Any]) -> None:
        baseline = join_lookup(
            self.warehouse[self.baseline], batch, "id_client", "left_semi"
        )
        baseline_spend = amount_or_zero("stored.montant")
        total_spend = (col("live.montant") + baseline_spend).cast(AMOUNT_TYPE)
        last_purchase_date = greatest("live.dernier_achat", "stored.dernier_achat")
        updates = (
            baseline.alias("stored")
            .join(batch.alias("live"), "id_client", "right")
            .select(
                "id_client",
                datediff(lit(self.as_of), last_purchase_date).alias("recence"),
                (col("live.frequence") + zeroifnull("stored.frequence")).alias(
                    "frequence"
                ),
                total_spend.alias("montant"),
                (
                    (total_spend > HIGH_SPEND_THRESHOLD)
                    & (baseline_spend <= HIGH_SPEND_THRESHOLD)
                ).alias("nouveau_gros_client"),
            )
        )
        updates = stage(updates)
        buyer_ranges = AffectedRanges(self.warehouse, self.name, "id_client", updates)
        self.warehouse.publish(
            {self.name: buyer_ranges.extended_by(updates, _get_latest_metrics)},
            notes=notes,
        )

    def result(self) -> DataFrame:
        return _get_latest_metrics(self.warehouse[self.name])


def _get_latest_metrics(metrics: DataFrame) -> DataFrame:
    return latest_per_key(metrics, ["id_client"], version="frequence")


class BasketSessions(FeedJob):
    """Sessionizes each buyer's sales with a 30-minute inactivity gap.

    A sale can arrive weeks late and merge two old sessions, so sessions are never finalized. The
    table is a changelog: ``sign`` 1 inserts a session and -1 retracts it when it is extended.
    It is range-partitioned by day, with sessions split at midnight so that a sale only affects
    its own day. Sessions that span midnight are merged on read.
    """

    name = "basket_session_log"
    gap_minutes = 30

    @property
    def _gap(self) -> int:
        return self.gap_minutes * MICROS_PER_MINUTE

    def publish(self, batch: DataFrame, notes: dict[str, Any]) -> None:
        sales = batch.selectExpr(
            "id_client",
            f"floor(unix_seconds(sent_at) / {SECONDS_PER_DAY}) AS jour",
            "unix_micros(sent_at) AS debut",
            "unix_micros(sent_at) AS fin",
            "1 AS nb_lignes",
            "quantite",
            "prix_total AS montant",
        )
        # Sales in the same gap-sized time bucket always share a session. Pre-aggregating them
        # limits skew to at most 48 rows per buyer per day.
        buckets = _merge_spans(
            sales.withColumn("part", floor(col("debut") / self._gap)), _BUYER_DAY_KEY
        )
        day_ranges = AffectedRanges(
            self.warehouse, self.name, "jour", _with_sign(buckets, 1)
        )
        batch_keys = sales.select(_BUYER_DAY_KEY).distinct()
        old_sessions = _compact_changelog(
            join_lookup(day_ranges.rows, batch_keys, _BUYER_DAY_KEY, "left_semi")
        ).drop("sign")
        new_sessions = self._sessions(old_sessions.unionByName(buckets), _BUYER_DAY_KEY)
        changes = stage(
            _compact_changelog(
                _with_sign(old_sessions, -1).unionByName(_with_sign(new_sessions, 1))
            )
        )
        self.warehouse.publish(
            {self.name: day_ranges.extended_by(changes, compact=_compact_changelog)},
            notes=notes,
        )

    def result(self) -> DataFrame:
        daily_sessions = _compact_changelog(self.warehouse[self.name])
        day_start = col("jour") * MICROS_PER_DAY
        gap_to_midnight = least(
            col("debut") - day_start, day_start + MICROS_PER_DAY - col("fin")
        )
        merged = self._sessions(
            daily_sessions.filter(gap_to_midnight <= self._gap), ["id_client"]
        )
        sessions = merged.union(
            daily_sessions.filter(gap_to_midnight > self._gap).select(merged.columns)
        )
        return sessions.withColumns(
            {name: timestamp_micros(name) for name in ("debut", "fin")}
        )

    def _sessions(self, spans: DataFrame, keys: list[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("debut", "fin")
        max_previous_end = F.max("fin").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = spans.withColumn(
            "after_gap", col("debut") - max_previous_end > self._gap
        )
        return _merge_spans(
            flagged.withColumn("part", count_if("after_gap").over(window)), keys
        )


def _merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge spans that share the same ``keys`` and ``part`` into a single span."""
    merged = spans.groupBy(*keys, "part").agg(
        F.min("debut").alias("debut"),
        F.max("fin").alias("fin"),
        F.sum("nb_lignes").alias("nb_lignes"),
        F.sum("quantite").alias("quantite"),
        total("montant").alias("montant"),
    )
    return merged.drop("part")


def _with_sign(sessions: DataFrame, sign: int) -> DataFrame:
    return sessions.withColumn("sign", lit(sign).cast("bigint"))


def _compact_changelog(log: DataFrame) -> DataFrame:
    """Sum ``sign`` per session and drop sessions whose inserts and retractions cancel out."""
    session_columns = [name for name in log.columns if name != "sign"]
    return (
        log.groupBy(*session_columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def run_stream_rfm_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each buyer's RFM metrics from the stream and flag new high spenders."""
    return replay_feed(RfmMetrics, spark, data_dir, output)


def run_stream_basket_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild baskets from streaming sale lines by grouping them into shopping sessions."""
    return replay_feed(BasketSessions, spark, data_dir, output)
