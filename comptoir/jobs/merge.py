"""Merge change feeds into the purchases and the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, explode, lit, when

from comptoir.model import ARTICLES, ARTICLE_PRODUCT_GROUPS, PURCHASES, Table
from comptoir.operators.constraints import constraint_violation
from comptoir.operators.joins import fits_broadcast, join_lookup, with_exists_flag
from comptoir.operators.tables import latest_per_key
from comptoir.sources import feed as till
from comptoir.sources.csv_files import read_csv, write_csv
from comptoir.sources.ranges import AffectedRanges
from comptoir.sources.scratch import new_folder, stage
from comptoir.sources.tables import open_tables, open_warehouse, require_tables
from comptoir.sources.warehouse import Warehouse


def history_table_name(table: Table) -> str:
    """Return the name of the table that tracks the change versions merged into ``table``."""
    return f"{table.name}_versions"


def merge_changes(
    warehouse: Warehouse,
    table: Table,
    changes: DataFrame,
    version_col: str,
    rejected: DataFrame,
    with_removed: bool = False,
) -> DataFrame:
    """Apply the latest change per key, by ``version_col``, as an insert, update or delete.

    Applied versions are tracked, so replayed changes and changes superseded in an earlier run
    are ignored. The first merge range-partitions the table by key; later merges read and rewrite
    only the affected ranges. Returns the merged table with each row's ``origin`` in this run:
    kept, updated or inserted. ``with_removed`` also includes the changes that deleted an existing
    row (origin ``removed``) and the previous versions of updated or deleted rows (origin
    ``displaced``).
    """
    require_tables(warehouse, [table.name])
    (key,), history_table = table.keys[0], history_table_name(table)
    latest = latest_per_key(changes, [key], version_col)
    versions = AffectedRanges(
        warehouse, history_table, key, changes.select(key, version_col)
    )
    if history_table in warehouse:
        prior_versions = join_lookup(
            versions.rows, changes.select(key).distinct(), key, "left_semi"
        )
        applied = prior_versions.groupBy(key).agg(F.max(version_col).alias("applied"))
        is_newer = f"applied IS NULL OR {version_col} > applied"
        latest = stage(latest.join(applied, key, "left").filter(is_newer))
    target = AffectedRanges(warehouse, table.name, key, latest)
    n_target_rows = target.estimated_rows()
    latest = stage(
        with_exists_flag(latest, target.rows, key, "was_stored", changes, n_target_rows)
    )

    # New keys match no target rows. Excluding them usually avoids shuffling the target.
    matched_keys = latest.filter("was_stored").select(key)
    if fits_broadcast(matched_keys):
        unchanged = target.rows.join(broadcast(matched_keys), key, "left_anti")
        previous_rows = target.rows.join(broadcast(matched_keys), key, "left_semi")
    else:
        flagged_keys = matched_keys.distinct().withColumn("is_displaced", lit(True))
        flagged_rows = stage(
            join_lookup(target.rows, flagged_keys, key, "left", n_unique=n_target_rows)
        )
        unchanged = flagged_rows.filter("is_displaced IS NULL").drop("is_displaced")
        previous_rows = flagged_rows.filter("is_displaced")
    upserts = latest.filter("NOT removes")
    merged = unchanged.unionByName(upserts.select(*table.columns))
    warehouse.publish(
        replace={
            table.name: target.replaced_by(
                merged, added=upserts.filter("NOT was_stored")
            ),
            history_table: versions.extended_by(latest.select(key, version_col)),
            f"{table.name}_rejected_changes": rejected,
        }
    )
    all_unchanged = unchanged.unionByName(target.other_rows()).selectExpr(
        *table.columns, "'kept' AS origin"
    )
    origin = "if(was_stored, 'updated', 'inserted') AS origin"
    result = all_unchanged.unionByName(upserts.selectExpr(*table.columns, origin))
    if not with_removed:
        return result
    deletes = latest.filter("was_stored AND removes IS NOT FALSE")
    result = result.unionByName(
        deletes.selectExpr(*table.columns, "'removed' AS origin")
    )
    previous_rows = stage(previous_rows.select(*table.columns))
    return result.unionByName(previous_rows.withColumn("origin", lit("displaced")))


def merge_purchases(
    warehouse: Warehouse,
    feed: DataFrame,
    keys_from: DataFrame | None = None,
    with_removed: bool = False,
) -> DataFrame:
    """Merge sales, corrections and cancellations from the point-of-sale feed into the purchases.

    ``keys_from`` is a cheaper-to-read DataFrame containing the feed's customer and article ids.
    """
    validated = stage(
        till.with_rejection_reason(feed, known=warehouse, keys_from=keys_from)
    )
    changes = till.to_change_records(validated)
    rejected = validated.filter("reason IS NOT NULL").distinct()
    return merge_changes(
        warehouse, PURCHASES, changes, "id_message", rejected, with_removed
    )


def validate_catalog(feed: DataFrame) -> DataFrame:
    """Add ``nom`` (base name plus colour) and a rejection ``reason``, null for valid changes."""
    name = when(col("nom_base").isNotNull(), concat_ws(" ", "nom_base", "couleur"))
    return feed.withColumn("nom", name).withColumn(
        "reason", constraint_violation(ARTICLES)
    )


def upsert_catalog(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert articles from the catalogue feed's valid changes, replacing matched rows in full."""
    validated = validate_catalog(feed)
    changes = validated.filter("reason IS NULL").select(
        *ARTICLES.columns, "id_change", lit(False).alias("removes")
    )
    rejected = validated.filter("reason IS NOT NULL").drop("nom").distinct()
    return merge_changes(warehouse, ARTICLES, changes, "id_change", rejected)


def get_distinct_links(feed: DataFrame) -> DataFrame:
    """Return the distinct (article, group) pairs across all changes in the catalogue feed."""
    return (
        feed.select("id_article", explode("group_list").alias("id_group"))
        .dropna()
        .distinct()
    )


def run_purchases_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new sales, corrections and cancellations into the stored purchases."""
    warehouse = open_warehouse(spark, data_dir, output)
    return merge_purchases(warehouse, warehouse["purchase_feed"])


def run_catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and changed articles from the catalogue feed."""
    warehouse = open_warehouse(spark, data_dir, output)
    return upsert_catalog(warehouse, warehouse["catalog_feed"])


def run_distinct_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feed's (article, group) pairs as sorted CSV, ready to load into the link table."""
    output_dir = output or new_folder(spark, "links")
    links = get_distinct_links(open_tables(spark, data_dir)["catalog_feed"])
    write_csv(links.orderBy(*ARTICLE_PRODUCT_GROUPS.columns), output_dir)
    return read_csv(spark, output_dir, ARTICLE_PRODUCT_GROUPS).select(
        *ARTICLE_PRODUCT_GROUPS.columns
    )
