"""Point-of-sale feed: sales, corrections and cancellations, delivered at least once, unordered."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from comptoir.model import PURCHASES
from comptoir.operators.constraints import find_orphan_keys, constraint_violation
from comptoir.operators.joins import join_lookup
from comptoir.sources.tables import Tables

SALE = "sale"
CORRECTION = "correction"
CANCEL = "cancel"


def filter_sales(feed: DataFrame) -> DataFrame:
    return feed.filter(col("event_kind") == SALE)


def filter_valid_sales(feed: DataFrame) -> DataFrame:
    """Return sales with no missing values and a positive quantity, without deduplicating."""
    return filter_sales(feed).filter(constraint_violation(PURCHASES).isNull())


def with_rejection_reason(
    messages: DataFrame, known: Tables | None = None, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add a ``reason`` column with the rejection reason, or null for valid messages.

    A cancellation needs only a purchase id. If ``known`` tables are given, other messages must
    also reference an existing customer and article. Only orphan keys are joined: they are usually
    few enough to broadcast, which avoids shuffling the messages. ``keys_from`` is an optional
    DataFrame with the same customer and article ids as ``messages`` that is cheaper to scan.
    """
    kind = col("event_kind")
    reason = (
        when(kind == CANCEL, when(col("id_transaction").isNull(), "missing"))
        .when(kind.isin(SALE, CORRECTION), constraint_violation(PURCHASES))
        .otherwise("unknown_kind")
    )
    validated = messages
    key_source = messages if keys_from is None else keys_from
    if known is not None:
        for column, parent in PURCHASES.parents.items():
            orphan_keys = find_orphan_keys(key_source, column, known[parent]).select(
                column
            )
            orphan_flags = orphan_keys.withColumn(f"not_in_{parent}", lit(True))
            validated = join_lookup(
                validated, orphan_flags, column, "left", keys_from=key_source
            )
            is_orphan = (kind != CANCEL) & col(f"not_in_{parent}")
            reason = coalesce(reason, when(is_orphan, "orphan"))
    return validated.select(*messages.columns, reason.alias("reason"))


def to_change_records(validated: DataFrame) -> DataFrame:
    """Convert valid rows from :func:`with_rejection_reason` to purchase change records.

    Cancellations are flagged as deletes in the ``removes`` column.
    """
    is_delete = (col("event_kind") == CANCEL).alias("removes")
    return validated.filter("reason IS NULL").select(
        *PURCHASES.columns, "id_message", is_delete
    )
