"""Append new point-of-sale (POS) sales to the purchases table and assign missing purchase ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from comptoir.model import PURCHASES
from comptoir.operators.joins import join_lookup, with_exists_flag
from comptoir.operators.ranking import with_position
from comptoir.sources import feed as till
from comptoir.sources.scratch import stage
from comptoir.sources.tables import open_warehouse
from comptoir.sources.warehouse import Warehouse

APPENDED = "appended"
REJECTED_SALES = "sales_not_appended"
ASSIGNED_KEYS = "assigned_keys"


def high_water_mark_key(id_column: str) -> str:
    """Return the metadata key that stores the highest value ever assigned to an id column."""
    return f"highest_{id_column}"


HIGH_WATER_MARK = high_water_mark_key("id_transaction")


def append_sales(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Append the sales that satisfy all constraints and return each sale's ``outcome``.

    Rejected sales are written to ``sales_not_appended`` as missing, out_of_range, orphan,
    already_stored, or repeat (an earlier sale has the same purchase id). Existing rows are not
    rewritten, and the append is idempotent: a replayed sale is rejected as already_stored.
    """
    validated = till.with_rejection_reason(
        till.filter_sales(feed).distinct(), known=warehouse
    )
    validated = with_exists_flag(
        validated, warehouse[PURCHASES.name], "id_transaction", "stored", feed
    )
    reason = coalesce("reason", when(col("stored"), "already_stored"))
    validated = stage(validated.withColumn("reason", reason))

    duplicate_keys = (
        validated.filter("reason IS NULL")
        .groupBy("id_transaction")
        .agg(F.min("id_message").alias("first"), count("*").alias("claims"))
        .filter("claims > 1")
    )
    outcome = expr(
        f"coalesce(reason, if(id_message > first, 'repeat', '{APPENDED}')) AS outcome"
    )
    joined = join_lookup(validated, duplicate_keys, "id_transaction", "left")
    classified = joined.select(*feed.columns, outcome)
    is_new = col("outcome") == APPENDED
    warehouse.publish(
        append={PURCHASES.name: classified.filter(is_new).select(*PURCHASES.columns)},
        replace={REJECTED_SALES: classified.filter(~is_new)},
    )
    return classified.select("id_message", "id_transaction", "outcome")


def assign_keys(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Assign missing purchase ids in message order, starting above the highest id ever used.

    Ids and the new high-water mark are published atomically, so a message keeps its id across
    runs and no id is reused. Returns all ids assigned so far.
    """
    pending = (
        till.filter_sales(feed)
        .filter("id_transaction IS NULL")
        .select("id_message")
        .distinct()
    )
    if ASSIGNED_KEYS in warehouse:
        pending = pending.join(warehouse[ASSIGNED_KEYS], "id_message", "left_anti")
    pending = stage(pending)

    # Scan the feed first: it usually has the highest ids, so predicate pushdown can then skip
    # most stored purchases using Parquet statistics.
    max_id = max(0, warehouse.note(HIGH_WATER_MARK) or 0)
    for df in (feed, warehouse[PURCHASES.name]):
        above_max = df.filter(col("id_transaction") > max_id)
        max_id = above_max.agg(F.max("id_transaction")).collect()[0][0] or max_id
    new_keys = with_position(pending, ["id_message"], "position").select(
        "id_message", (col("position") + max_id).alias("id_transaction")
    )
    warehouse.publish(
        append={ASSIGNED_KEYS: new_keys},
        notes={HIGH_WATER_MARK: max_id + pending.count()},
    )
    return warehouse[ASSIGNED_KEYS]


def with_assigned_keys(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Fill missing purchase ids using :func:`assign_keys` so the feed can be appended or merged."""
    assigned_keys = assign_keys(warehouse, feed).toDF("id_message", "assigned")
    joined = join_lookup(feed, assigned_keys, "id_message", "left")
    purchase_id = coalesce("id_transaction", "assigned")
    return joined.withColumn("id_transaction", purchase_id).select(*feed.columns)


def run_purchases_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Idempotently append new POS sales to the purchases table."""
    warehouse = open_warehouse(spark, data_dir, output)
    return append_sales(warehouse, warehouse["purchase_feed"])


def run_assign_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign sequential ids above the high-water mark to sales without a purchase id."""
    warehouse = open_warehouse(spark, data_dir, output)
    return assign_keys(warehouse, warehouse["purchase_feed"])
