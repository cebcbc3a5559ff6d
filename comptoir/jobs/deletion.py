"""Delete customers, articles and product groups while preserving referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from comptoir.model import (
    ARTICLES,
    CUSTOMERS,
    ARTICLE_PRODUCT_GROUPS,
    PRODUCT_GROUPS,
    PURCHASES,
    RFM_SCORES,
    Table,
)
from comptoir.operators.constraints import ReferenceCounts, count_references
from comptoir.operators.joins import join_lookup, with_exists_flag
from comptoir.operators.tables import union_all
from comptoir.session import run_concurrently
from comptoir.sources.scratch import stage
from comptoir.sources.tables import Tables, open_warehouse
from comptoir.sources.warehouse import Warehouse

DELETABLE_TABLES = (CUSTOMERS, ARTICLES, PRODUCT_GROUPS)


def cascade_delete(
    warehouse: Warehouse, requests: DataFrame, ref_counts: ReferenceCounts | None = None
) -> DataFrame:
    """Delete the requested rows with their links and scores, publishing all tables atomically.

    Returns each target's ``outcome``: unknown, refused (still referenced by purchases) or
    deleted. A refused request does not block the others.
    """

    def stage_outcomes(table: Table) -> DataFrame:
        return stage(_verdicts(warehouse, requests, table, ref_counts or {}))

    outcomes = run_concurrently(warehouse.spark, stage_outcomes, DELETABLE_TABLES)
    children = [
        child
        for child in (ARTICLE_PRODUCT_GROUPS, RFM_SCORES)
        if child.name in warehouse
    ]
    remaining = {child.name: warehouse[child.name] for child in children}
    for table, targets in zip(DELETABLE_TABLES, outcomes, strict=True):
        (key,) = table.keys[0]
        deleted_keys = targets.filter("outcome = 'deleted'").select(
            col("target_id").alias(key)
        )
        remaining[table.name] = join_lookup(
            warehouse[table.name], deleted_keys, key, "left_anti"
        )
        for child in (child for child in children if key in child.parents):
            child_df = join_lookup(
                remaining[child.name], deleted_keys, key, "left_anti"
            )
            remaining[child.name] = child_df.select(*child.columns)
    warehouse.publish(replace=remaining)
    return union_all(outcomes)


def _verdicts(
    tables: Tables, requests: DataFrame, table: Table, ref_counts: ReferenceCounts
) -> DataFrame:
    (key,) = table.keys[0]
    requested_keys = requests.select(key).dropna().distinct()
    targets = with_exists_flag(requested_keys, tables[table.name], key, "known")
    for child, count_col in (
        (PURCHASES, "purchases"),
        (ARTICLE_PRODUCT_GROUPS, "links"),
    ):
        if key in child.parents:
            counts = ref_counts.get(
                (child.name, key), count_references(tables[child.name], key)
            )
            targets = targets.join(counts.toDF(key, count_col), key, "left").fillna(
                0, [count_col]
            )
        else:
            targets = targets.withColumn(count_col, lit(0).cast("bigint"))
    outcome = (
        when(~col("known"), "unknown")
        .when(col("purchases") > 0, "refused")
        .otherwise("deleted")
    )
    return targets.withColumn("outcome", outcome).selectExpr(
        f"'{table.name}' AS entity",
        f"{key} AS target_id",
        "outcome",
        "if(outcome = 'deleted', links, 0) AS links_removed",
    )


def run_cascade_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete the requested rows and their links, unless purchases still reference them."""
    warehouse = open_warehouse(spark, data_dir, output)
    return cascade_delete(warehouse, warehouse["delete_requests"])
