"""Shared source, exactly-once sink and replay logic for point-of-sale (POS) streaming jobs."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from comptoir.model import PURCHASE_FEED, Table
from comptoir.session import is_local, get_shuffle_partitions, temporary_settings
from comptoir.sources import scratch, storage
from comptoir.sources.feed import filter_valid_sales
from comptoir.sources.tables import open_warehouse
from comptoir.sources.warehouse import Warehouse

# Cap the micro-batch size so that it does not grow with the backlog after an outage.
MAX_BATCH_BYTES = 16 * 2**30
# Default batch count for an archive replay, and the rows per batch above which more are used.
REPLAY_DELIVERIES, DELIVERY_ROWS = 3, 500_000_000
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_feed(
    spark: SparkSession,
    input_dir: str,
    source: Table = PURCHASE_FEED,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream POS messages from Parquet files in ``input_dir`` and its subdirectories."""
    rate_limit = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    reader = spark.readStream.schema(source.schema)
    return reader.options(recursiveFileLookup=True, **rate_limit).parquet(input_dir)


def deduplicate_sales(feed: DataFrame) -> DataFrame:
    """Deduplicate valid sales without a watermark, since duplicates can arrive arbitrarily late."""
    return filter_valid_sales(feed).dropDuplicates(["id_message"])


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB settings, since deduplication state with no watermark outgrows the heap."""
    settings = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # Each partition opens and commits a state store, and Spark never coalesces small ones.
        num_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    return settings


class FeedJob(ABC):
    """Base class for streaming queries that commit each micro-batch as one warehouse release.

    The batch id is committed atomically with the tables, which makes writes idempotent: if Spark
    retries an already published batch after a failure, the job does not publish it again.
    """

    name: str
    source = PURCHASE_FEED
    output_mode = "append"

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.folder = f"{warehouse.root}/_streams/{self.name}"
        self._progress = f"{self.name}_batch"

    @property
    def last_batch(self) -> int:
        """The id of the last published batch, or -1 if none has been published."""
        return self.warehouse.notes.get(self._progress, -1)

    def arrival_order(self) -> Column:
        """Return a numeric sort key for arrival order; by default, the position in the archive."""
        return monotonically_increasing_id()

    def transform(self, feed: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return deduplicate_sales(feed)

    @abstractmethod
    def publish(self, batch: DataFrame, notes: dict[str, Any]) -> None:
        """Publish the changes from one :meth:`transform` batch in one release with ``notes``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last published batch."""

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a trigger interval, process the backlog and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(feed)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._publish_once)
            .trigger(**trigger)
        )
        with temporary_settings(
            feed.sparkSession, _state_store_settings(feed.sparkSession)
        ):
            return writer.start()

    def _publish_once(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id < self.last_batch:
            raise RuntimeError(
                f"The checkpoint in {self.folder} is older than the job's tables"
            )
        batch.persist()
        try:
            # Materialize the batch even on a retry: Spark only commits state for computed batches.
            batch.count()
            if batch_id > self.last_batch:
                with scratch.scope(self.warehouse.spark):
                    self.publish(batch, {self._progress: batch_id})
        finally:
            batch.unpersist()

    def replay(
        self, archive: DataFrame, num_batches: int = REPLAY_DELIVERIES
    ) -> DataFrame:
        """Backfill from archived messages in arrival order and return the result.

        The archive is fed to the job's input directory in batches of roughly equal size. The query
        stops after each one and resumes from its checkpoint for the next, as a scheduled run would.
        """
        spark = self.warehouse.spark
        input_dir = f"{self.folder}/inbox"
        staging_dir = storage.unique_path(self.folder, "landing")
        indexed = archive.withColumn("position", self.arrival_order())
        num_batches = max(num_batches, archive.count() // DELIVERY_ROWS + 1)
        probabilities = [k / num_batches for k in range(1, num_batches)]
        bounds = (
            indexed.approxQuantile("position", probabilities, 0.03 / num_batches)
            if probabilities
            else []
        )
        batch_index = sum(
            ((col("position") > bound).cast("int") for bound in bounds), lit(0)
        )
        batched = indexed.withColumn("delivery", batch_index).drop("position")
        batched.write.partitionBy("delivery").parquet(staging_dir)

        storage.make_folder(spark, input_dir)
        for i in range(num_batches):
            source = f"{staging_dir}/delivery={i}"
            target = storage.unique_path(input_dir, "delivery")
            if storage.exists(spark, source):
                storage.move(spark, source, target)
            else:
                archive.limit(0).write.parquet(target)
            self.start(
                read_feed(spark, input_dir, self.source, None)
            ).awaitTermination()
        return self.result()


def replay_feed(
    job_class: type[FeedJob], spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    """Run a job over the archived ``purchase_feed`` in ``data_dir``."""
    warehouse = open_warehouse(spark, data_dir, output)
    return job_class(warehouse).replay(warehouse[PURCHASE_FEED.name])
