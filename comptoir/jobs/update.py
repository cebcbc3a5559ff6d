"""Update the whole database from its change feeds in a single release."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from comptoir.functions.money import AMOUNT_TYPE
from comptoir.jobs.append import with_assigned_keys
from comptoir.jobs.database import CONTROL_AMOUNTS, broken_references, register_database
from comptoir.jobs.deletion import cascade_delete
from comptoir.jobs.incremental import MID_YEAR_SCORING_DATE
from comptoir.jobs.merge import validate_catalog, merge_purchases, upsert_catalog
from comptoir.model import (
    DATABASE_TABLES,
    SOURCE_TABLES,
    ARTICLE_PRODUCT_GROUPS,
    PURCHASES,
    RFM_SCORES,
    Table,
)
from comptoir.operators.constraints import count_references
from comptoir.operators.joins import join_lookup
from comptoir.operators.tables import latest_per_key, union_all
from comptoir.plans import rfm
from comptoir.sources.feed import CANCEL
from comptoir.sources.scratch import stage
from comptoir.sources.tables import open_warehouse
from comptoir.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REFUSED_DELETIONS = "refused_deletions"
BROKEN_REFERENCES = "broken_references"


def update_database(
    warehouse: Warehouse,
    catalog_feed: DataFrame,
    purchase_feed: DataFrame,
    delete_requests: DataFrame,
    as_of: date = MID_YEAR_SCORING_DATE,
) -> DataFrame:
    """Merge the catalogue and purchase feeds, rescore the buyers, then apply delete requests.

    Sales without an id are assigned one and stored. Rejected changes are written to separate
    tables with a reason. Rerunning on the same inputs is a no-op. Returns the rows that changed.
    """
    before = {table.name: warehouse[table.name] for table in SOURCE_TABLES}
    has_scores = RFM_SCORES.name in warehouse
    if has_scores:
        before[RFM_SCORES.name] = warehouse[RFM_SCORES.name]
    with warehouse.one_release():
        _update_catalog(warehouse, catalog_feed)
        messages = with_assigned_keys(warehouse, purchase_feed)
        merged = merge_purchases(
            warehouse, messages, keys_from=purchase_feed, with_removed=True
        )
        upserts = merged.filter("origin IN ('updated', 'inserted')")
        previous_rows = merged.filter("origin = 'displaced'")

        # Purchases are final here, so scoring, deletion and the audit reuse the same aggregates.
        purchases = warehouse[PURCHASES.name]
        if has_scores:
            metrics = stage(rfm.rfm_metrics(purchases, as_of))
        else:
            # The diff also needs baseline scores. Aggregate unchanged rows once for both sets.
            unchanged_totals = stage(rfm.buyer_totals(merged.filter("origin = 'kept'")))
            metrics = stage(rfm.rfm_metrics(upserts, as_of, others=unchanged_totals))
            baseline_metrics = rfm.rfm_metrics(previous_rows, others=unchanged_totals)
            before[RFM_SCORES.name] = rfm.customer_scores(
                before, metrics=baseline_metrics
            )
        reference_counts = {
            (PURCHASES.name, "id_client"): rfm.buyer_reference_counts(metrics),
            (PURCHASES.name, "id_article"): stage(
                count_references(purchases, "id_article")
            ),
        }
        rfm.store_scores(warehouse, rfm.customer_scores(warehouse, as_of, metrics))
        rejected_deletes = cascade_delete(
            warehouse, delete_requests, reference_counts
        ).filter("outcome != 'deleted'")
        reason = "if(outcome = 'refused', 'has_purchases', outcome) AS reason"
        warehouse.publish(
            replace={
                REFUSED_DELETIONS: rejected_deletes.selectExpr(
                    "entity", "target_id", reason
                ),
                BROKEN_REFERENCES: broken_references(warehouse, reference_counts),
            }
        )
    register_database(warehouse)
    for row in (
        warehouse[BROKEN_REFERENCES]
        .groupBy("entity", "parent")
        .sum("n_records")
        .collect()
    ):
        log.warning("Rows of %s that refer to missing %s: %d", *row)

    # Compare only updated or cancelled purchases; the merge output has both row versions.
    cancelled_ids = purchase_feed.filter(col("event_kind") == CANCEL).select(
        "id_transaction"
    )
    deleted_ids = merged.filter("origin = 'removed'").select("id_transaction")
    updated_ids = merged.filter("origin = 'updated'").select("id_transaction")
    changed_ids = stage(
        cancelled_ids.distinct()
        .join(deleted_ids, "id_transaction", "left_semi")
        .union(updated_ids)
    )
    before[PURCHASES.name] = join_lookup(
        previous_rows, changed_ids, "id_transaction", "left_semi"
    )
    after = {table.name: warehouse[table.name] for table in DATABASE_TABLES}
    after[PURCHASES.name] = upserts
    return union_all(
        _diff_table(t, before[t.name], after[t.name]) for t in DATABASE_TABLES
    )


def _update_catalog(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert articles; an applied change that lists groups also replaces the article's links."""
    applied = upsert_catalog(warehouse, feed).filter("origin != 'kept'")
    valid_changes = validate_catalog(feed).filter("reason IS NULL")
    latest = latest_per_key(valid_changes, ["id_article"], "id_change")
    group_lists = latest.join(applied, "id_article", "left_semi").select(
        "id_article", "group_list"
    )
    group_lists = stage(group_lists.dropna())
    candidate_links = group_lists.selectExpr(
        "id_article", "explode(array_distinct(group_list)) AS id_group"
    )
    new_links = join_lookup(
        candidate_links, warehouse["product_groups"].select("id_group"), "id_group"
    )
    unchanged_links = join_lookup(
        warehouse[ARTICLE_PRODUCT_GROUPS.name],
        group_lists.select("id_article"),
        "id_article",
        "left_anti",
    )
    warehouse.publish(
        replace={ARTICLE_PRODUCT_GROUPS.name: unchanged_links.unionByName(new_links)}
    )


def _diff_table(table: Table, old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per inserted, updated or deleted key, with its final amount and segment."""
    key, row = table.keys[0], struct(*table.columns)
    versions = union_all(
        [old.select(*key, row.alias("old")), new.select(*key, row.alias("new"))]
    )
    amount = (
        f"new.{CONTROL_AMOUNTS[table.name]}"
        if table.name in CONTROL_AMOUNTS
        else "NULL"
    )
    return (
        versions.groupBy(*key)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            f"'{table.name}' AS entity",
            f"{key[0]} AS row_id",
            f"bigint({'id_group' if table is ARTICLE_PRODUCT_GROUPS else 'NULL'}) AS id_group",
            "if(old IS NULL, 'inserted', if(new IS NULL, 'deleted', 'updated')) AS outcome",
            f"cast({amount} AS {AMOUNT_TYPE}) AS amount",
            f"string({'new.segment' if table is RFM_SCORES else 'NULL'}) AS segment",
        )
    )


def run_database_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = MID_YEAR_SCORING_DATE,
) -> DataFrame:
    """Apply all feeds and delete requests in a single release and return the changed rows."""
    warehouse = open_warehouse(spark, data_dir, output)
    inputs = (
        warehouse[name] for name in ("catalog_feed", "purchase_feed", "delete_requests")
    )
    return update_database(warehouse, *inputs, as_of)
