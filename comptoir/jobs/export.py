"""Export the stored tables as CSV and publish the standard reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import StringType

from comptoir.jobs.database import control_total
from comptoir.model import SOURCE_TABLES, Table
from comptoir.operators.tables import union_all
from comptoir.plans import reports
from comptoir.plans.catalog import article_totals
from comptoir.session import run_concurrently
from comptoir.sources.csv_files import read_csv, write_csv
from comptoir.sources.scratch import new_folder, stage
from comptoir.sources.tables import Tables, open_tables, open_warehouse
from comptoir.sources.warehouse import Warehouse


def export_csv(spark: SparkSession, tables: Tables, csv_dir: str) -> None:
    """Write each source table to its own CSV directory.

    The round trip is lossless, except that empty strings are read back as null.
    """

    def export_table(table: Table) -> None:
        write_csv(tables[table.name].select(*table.columns), f"{csv_dir}/{table.name}")

    run_concurrently(spark, export_table, SOURCE_TABLES)


def compute_export_metrics(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read back each export and return its row, null and character counts and control total."""

    def compute_table_metrics(table: Table) -> DataFrame:
        string_cols = [
            field.name
            for field in table.fields
            if isinstance(field.dataType, StringType)
        ]
        null_count_sql = " + ".join(f"int({name} IS NULL)" for name in table.columns)
        char_count_sql = (
            " + ".join(f"ifnull(length({name}), 0)" for name in string_cols) or "0"
        )
        return read_csv(spark, f"{csv_dir}/{table.name}", table).agg(
            lit(table.name).alias("entity"),
            count("*").alias("n_rows"),
            expr(f"ifnull(sum({null_count_sql}), 0) AS n_nulls"),
            expr(f"ifnull(sum({char_count_sql}), 0) AS n_chars"),
            control_total(table),
        )

    return union_all(run_concurrently(spark, compute_table_metrics, SOURCE_TABLES))


def publish_reports(warehouse: Warehouse) -> DataFrame:
    """Publish the eight standard reports atomically and return their row counts."""
    purchases = warehouse["purchases"]
    articles = warehouse["articles"]
    reports.register_views(warehouse)
    article_sales = stage(article_totals(purchases))
    report_dfs = {
        "priciest_articles": reports.priciest_articles(articles),
        "big_spenders": reports.big_spenders(purchases),
        "latest_sales": reports.latest_sales(warehouse),
        "country_revenue": reports.country_revenue(purchases, warehouse["customers"]),
        "above_season_average": reports.above_season_average(articles),
        "channel_sales": reports.channel_sales(purchases),
        "top_group_per_season": reports.top_group_per_season(warehouse, article_sales),
        "season_sales_view": reports.rank_seasons(
            reports.season_sales(warehouse, article_sales)
        ),
    }
    warehouse.publish(replace=report_dfs)
    return union_all(
        warehouse[name].agg(lit(name).alias("report"), count("*").alias("n_rows"))
        for name in report_dfs
    )


def run_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the five source tables as CSV and compute validation metrics from the output."""
    csv_dir = output or new_folder(spark, "csv")
    export_csv(spark, open_tables(spark, data_dir), csv_dir)
    return compute_export_metrics(spark, csv_dir)


def run_report_pack(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the eight standard reports and write each to its own directory."""
    return publish_reports(open_warehouse(spark, data_dir, output))
