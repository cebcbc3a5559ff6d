"""Import another retail chain's delivery into the database, remapping its ids."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from comptoir.jobs.append import high_water_mark_key
from comptoir.jobs.database import IMPORTED_RECORDS, register_database
from comptoir.jobs.load import split_valid_and_rejected
from comptoir.model import SOURCE_TABLES, ARTICLE_PRODUCT_GROUPS, PRODUCT_GROUPS, Table
from comptoir.operators.joins import join_lookup
from comptoir.operators.ranking import with_position
from comptoir.operators.tables import union_all
from comptoir.plans import rfm
from comptoir.session import run_concurrently
from comptoir.sources.scratch import scope, stage
from comptoir.sources.tables import open_warehouse
from comptoir.sources.warehouse import Warehouse

IMPORT_REJECTS = "takeover_rejects"
TABLES_WITH_IDS = [
    table for table in SOURCE_TABLES if table is not ARTICLE_PRODUCT_GROUPS
]
ID_COLUMNS = [table.columns[0] for table in TABLES_WITH_IDS]


def import_delivery(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append a delivery's valid records to the stored tables and rescore, in a single release.

    Records get new ids above the high-water mark and foreign keys are remapped; a group whose
    name already exists reuses that group's id. The import is idempotent: a delivery is identified
    by a hash of its valid records. Returns each record's original ``source_id`` and final ids.
    """
    with scope(warehouse.spark):
        records, rejected = split_valid_and_rejected(lines)
        delivery_hash = lit(_content_hash(records))
        is_current_delivery = col("delivery") == delivery_hash
        if (
            IMPORTED_RECORDS not in warehouse
            or warehouse[IMPORTED_RECORDS].filter(is_current_delivery).isEmpty()
        ):
            with warehouse.one_release():
                mapping = _insert(warehouse, records).withColumn(
                    "delivery", delivery_hash
                )
                rejected = rejected.withColumn("delivery", delivery_hash)
                warehouse.publish(
                    append={IMPORTED_RECORDS: mapping, IMPORT_REJECTS: rejected}
                )
                rfm.store_scores(warehouse, rfm.customer_scores(warehouse))
    register_database(warehouse)
    return warehouse[IMPORTED_RECORDS].filter(is_current_delivery).drop("delivery")


def _content_hash(records: Mapping[str, DataFrame]) -> str:
    """Return a hash of the records that is independent of row order and file layout."""
    hashes = union_all(
        df.select(xxhash64(lit(name), "*").alias("hash"))
        for name, df in records.items()
    )
    return "{}:{}".format(*hashes.agg(count("*"), bit_xor("hash")).collect()[0])


def _insert(warehouse: Warehouse, records: Mapping[str, DataFrame]) -> DataFrame:
    """Append the records with their final ids and return the source-to-final id mapping."""
    spark = warehouse.spark
    final_ids = {}
    high_water_marks = {}
    assignments = run_concurrently(
        spark,
        lambda table: _assign_final_ids(warehouse, table, records[table.name]),
        TABLES_WITH_IDS,
    )
    for key, (ids, high_water_mark) in zip(ID_COLUMNS, assignments, strict=True):
        final_ids[key], high_water_marks[high_water_mark_key(key)] = (
            ids,
            high_water_mark,
        )

    def remap_ids(table: Table) -> DataFrame:
        df = records[table.name].withColumn("source_id", col(table.columns[0]))
        for key in (key for key in ID_COLUMNS if key in table.columns):
            ids = (
                final_ids[key].drop("outcome")
                if key in table.parents
                else final_ids[key]
            )
            df = join_lookup(df, ids, key, keys_from=records[table.name])
            df = df.withColumn(key, col("final_id")).drop("final_id")
        return stage(
            df.withColumn("outcome", lit("inserted"))
            if table is ARTICLE_PRODUCT_GROUPS
            else df
        )

    remapped = list(
        zip(SOURCE_TABLES, run_concurrently(spark, remap_ids, SOURCE_TABLES))
    )
    inserts = {
        t.name: df.filter("outcome = 'inserted'").select(t.columns)
        for t, df in remapped
    }
    warehouse.publish(append=inserts, notes=high_water_marks)
    mapping = union_all(
        df.withColumn("entity", lit(table.name)) for table, df in remapped
    )
    return mapping.select("entity", "source_id", "outcome", *ID_COLUMNS)


def _assign_final_ids(
    warehouse: Warehouse, table: Table, records: DataFrame
) -> tuple[DataFrame, int]:
    """Return each source id with its ``final_id`` and ``outcome``, and the new high-water mark."""
    key = table.columns[0]
    existing = warehouse[table.name]
    max_id = existing.agg(F.max(key)).collect()[0][0]
    high_water_mark = max(0, max_id or 0, warehouse.note(high_water_mark_key(key)) or 0)
    matched = []
    if table is PRODUCT_GROUPS:
        ids_by_name = existing.groupBy("nom_group").agg(F.min(key).alias("final_id"))
        name_matches = records.join(ids_by_name, "nom_group")
        matched = [name_matches.selectExpr(key, "final_id", "'matched' AS outcome")]
        records = stage(records.join(ids_by_name, "nom_group", "left_anti"))
    numbered = with_position(records.select(key), [key], "position")
    inserted = numbered.selectExpr(
        key, f"position + {high_water_mark} AS final_id", "'inserted' AS outcome"
    )
    return stage(union_all([inserted, *matched])), high_water_mark + records.count()


def run_delivery_takeover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import another retail chain's delivery into the database, remapping all record ids."""
    warehouse = open_warehouse(spark, data_dir, output)
    return import_delivery(warehouse, warehouse["csv_lines"])
