"""Dashboard metrics for multiple filter selections, computed in one pass over the purchases."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    grouping_id,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    size,
    struct,
    when,
)

from comptoir.functions.dates import month_label, month_number
from comptoir.functions.money import AMOUNT_TYPE, mean_amount, amount_or_zero, total
from comptoir.model import SOURCE_TABLES
from comptoir.operators.joins import join_lookup
from comptoir.operators.tables import union_all
from comptoir.plans.catalog import with_categories
from comptoir.plans.dashboard import ALL_COUNTRIES, ALL_SEASONS, join_dimensions
from comptoir.plans.rfm import current_segments
from comptoir.sources.scratch import stage
from comptoir.sources.tables import Tables, open_tables, open_warehouse, require_tables

# A cell is one combination of values of the four filter dimensions.
CELL_DIMENSIONS = ("saison", "canal", "pays", "segment")
DETAIL_DIMENSIONS = ("mois", "categorie", "id_client")
TOP_CATEGORIES = 10


def dashboard_snapshot(tables: Tables, selections: DataFrame) -> DataFrame:
    """Compute all KPI cards and charts per saved selection, as ``figure``, labels and ``valeur``.

    Sales are pre-aggregated by cell and then joined to the selections, so adding a selection
    does not require another scan of the purchases.
    """
    require_tables(tables, (table.name for table in SOURCE_TABLES))
    segments = current_segments(tables)
    filter_values = _build_filter_values(selections, has_scores=not segments.isEmpty())
    customers, profiles = _assign_profile_ids(tables["customers"], segments)
    cell_aggs = stage(_aggregate_cells(tables, customers))
    totals = stage(cell_aggs.filter("id_client IS NULL"))
    cells = totals.filter("mois IS NOT NULL").select("cell").distinct()
    matches = stage(_match_cells_to_selections(cells, profiles, filter_values))

    def join_selections(df: DataFrame) -> DataFrame:
        return join_lookup(df, matches, "cell").select("*", "cell.*")

    by_month = join_selections(totals.filter("categorie IS NULL"))
    dated_totals = by_month.filter("mois IS NOT NULL")
    figures = [
        _build_kpi_cards(
            selections,
            by_month,
            join_selections(cell_aggs.filter("id_client IS NOT NULL")),
        ),
        _build_chart(dated_totals, "canal", col("canal")),
        _build_chart(dated_totals, "mois", month_label(col("mois"))),
        *_build_category_charts(
            join_selections(totals.filter("categorie IS NOT NULL"))
        ),
        _build_segment_chart(segments, filter_values),
    ]
    return union_all(figures).select(
        "id_filter", "figure", "label_1", "label_2", "valeur"
    )


def _build_filter_values(selections: DataFrame, has_scores: bool) -> DataFrame:
    """Build an array of accepted values per selection and filter. A single null is a wildcard."""
    wildcard = array(lit(None).cast("string"))

    def normalize_values(values: Column) -> Column:
        accepted = array_distinct(array_compact(values))
        return when(size(values) > 0, accepted).otherwise(wildcard)

    return selections.select(
        "id_filter",
        array(nullif("saison", lit(ALL_SEASONS))).alias("saison"),
        normalize_values(col("canaux")).alias("canal"),
        array(nullif("pays", lit(ALL_COUNTRIES))).alias("pays"),
        (normalize_values(col("segments")) if has_scores else wildcard).alias(
            "segment"
        ),
    )


def _assign_profile_ids(
    customers: DataFrame, segments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each customer's ``id_profile`` and a lookup from that id to country and segment.

    The surrogate key is much smaller than the two strings, reducing shuffle size for purchases.
    """
    profile = struct("pays", "segment").alias("profile")
    enriched = stage(
        customers.join(segments, "id_client", "left").select("id_client", profile)
    )
    profiles = enriched.select("profile").distinct()
    profiles = stage(profiles.withColumn("id_profile", monotonically_increasing_id()))
    customer_profile_ids = join_lookup(enriched, profiles, "profile").drop("profile")
    return customer_profile_ids, profiles.select("id_profile", "profile.*")


def _aggregate_cells(tables: Tables, customers: DataFrame) -> DataFrame:
    """Aggregate denormalized sales by (cell, month), (cell, category) and (cell, buyer).

    A row with null month, category and buyer holds a cell's undated purchases. Each grouping set
    computes only the measures its figures need; buyer rows, by far the most numerous, need none.
    """
    month = month_number("date_achat").alias("mois")
    articles = tables["articles"].select("id_article", "saison", "prix")
    sales = join_dimensions(
        tables["purchases"].select("*", month).drop("date_achat", "quantite"),
        customers,
        with_categories(articles, tables, "left").drop("id_group"),
    )

    def mask_by_grain(column: str, *grains: str) -> Column:
        return when(col("detail").isin(*grains), col(column))

    cell_keys = ("id_profile", "saison", "canal")
    return (
        sales.withColumn("detail", explode(lit(list(DETAIL_DIMENSIONS))))
        .filter("detail != 'categorie' OR categorie IS NOT NULL")
        .groupBy(
            *cell_keys,
            *(mask_by_grain(name, name).alias(name) for name in DETAIL_DIMENSIONS),
        )
        .agg(
            total(mask_by_grain("prix_total", "mois", "categorie")).alias("ca_total"),
            count_if(col("detail") == "mois").alias("nb_lignes"),
            total(mask_by_grain("prix", "mois")).alias("somme_prix"),
        )
        .withColumn("cell", struct(*cell_keys))
        .drop(*cell_keys)
    )


def _match_cells_to_selections(
    cells: DataFrame, profiles: DataFrame, choices: DataFrame
) -> DataFrame:
    """Return the (cell, selection) pairs where the cell satisfies the selection's filters.

    Each cell is exploded into all combinations of values and null wildcards to allow an equi-join.
    """
    cells = cells.select("cell", "cell.*").join(profiles, "id_profile")
    for name in CELL_DIMENSIONS:
        value_or_wildcard = array_distinct(array(name, lit(None)))
        cells = cells.withColumn(name, explode(value_or_wildcard))
        choices = choices.withColumn(name, explode(name))
    join_key = struct(*CELL_DIMENSIONS).alias("pattern")
    cell_keys = cells.select("cell", join_key)
    filter_keys = choices.select("id_filter", join_key)
    return cell_keys.join(filter_keys, "pattern").drop("pattern")


def _build_kpi_cards(
    selections: DataFrame, by_month: DataFrame, by_buyer: DataFrame
) -> DataFrame:
    buyers = by_buyer.groupBy("id_filter").agg(
        count_distinct("id_client").alias("nb_clients")
    )
    totals = by_month.groupBy("id_filter").agg(
        total("ca_total").alias("ca_total"),
        F.sum("nb_lignes").alias("nb_lignes"),
        total("somme_prix").alias("somme_prix"),
    )
    kpis = {
        "ca_total": col("ca_total"),
        "nb_lignes": col("nb_lignes"),
        "nb_clients": col("nb_clients"),
        "panier_moyen": mean_amount("ca_total", "nb_lignes"),
        "prix_unitaire_moyen": mean_amount("somme_prix", "nb_lignes"),
    }
    return (
        selections.join(totals, "id_filter", "left")
        .join(buyers, "id_filter", "left")
        .select(
            "id_filter",
            *(amount_or_zero(value).alias(name) for name, value in kpis.items()),
        )
        .unpivot("id_filter", list(kpis), "figure", "valeur")
    )


def _build_chart(sums: DataFrame, figure: str, *labels: Column) -> DataFrame:
    label_cols = [
        label.alias(f"label_{index}") for index, label in enumerate(labels, start=1)
    ]
    chart_data = sums.groupBy("id_filter", *label_cols).agg(
        total("ca_total").alias("valeur")
    )
    return chart_data.withColumn("figure", lit(figure))


def _build_category_charts(by_category: DataFrame) -> list[DataFrame]:
    season = col("saison")
    category = col("categorie")
    rank_window = Window.partitionBy("id_filter").orderBy(desc("valeur"), "label_1")
    ranked = _build_chart(by_category, "top_categories", category).withColumn(
        "rang", row_number().over(rank_window)
    )
    return [
        _build_chart(
            by_category.filter(season.isNotNull()), "saison_categorie", season, category
        ),
        ranked.filter(col("rang") <= TOP_CATEGORIES).drop("rang"),
    ]


def _build_segment_chart(segments: DataFrame, choices: DataFrame) -> DataFrame:
    sizes = segments.groupBy(col("segment").alias("label_1")).count()
    keyed_sizes = sizes.withColumn("offered", explode(array("label_1", lit(None))))
    filter_keys = choices.select("id_filter", explode("segment").alias("asked"))
    return keyed_sizes.join(filter_keys, expr("offered <=> asked")).selectExpr(
        "id_filter",
        "'segments' AS figure",
        "label_1",
        f"cast(count AS {AMOUNT_TYPE}) AS valeur",
    )


def sales_cube(tables: Tables) -> DataFrame:
    """Build a cube of revenue and exact distinct buyer counts over the four filter dimensions.

    ``niveau`` is the grouping id bitmask: 8 for all seasons, 4 for all channels, 2 for all
    countries and 1 for all segments. A buyer has one country and one segment, so only rollups
    over season or channel can double-count. Flagging one row per buyer and group for each grouping
    set of those two reduces all 16 distinct counts to sums without replicating per-buyer rows.
    """
    purchases = tables["purchases"].drop("date_achat", "quantite")
    seasons = tables["articles"].select("id_article", "saison")
    buyers = tables["customers"].join(current_segments(tables), "id_client")

    def is_first_row(keys: tuple[str, ...], order_by: tuple[str, ...]) -> Column:
        return (
            row_number().over(Window.partitionBy("id_client", *keys).orderBy(*order_by))
            == 1
        )

    # Order must match niveau div 4: (season, channel), season only, channel only, neither.
    first_row_flags = {
        "in_both": lit(True),
        "in_season": is_first_row(("saison",), ("canal",)),
        "in_channel": is_first_row(("canal",), ("saison",)),
        "overall": is_first_row((), ("canal", "saison")),
    }
    sum_exprs = [
        F.sum("nb_ventes").alias("nb_ventes"),
        total("ca_total").alias("ca_total"),
    ]
    cube = (
        join_lookup(purchases, seasons, "id_article")
        .groupBy("id_client", "saison", "canal")
        .agg(count("*").alias("nb_ventes"), total("prix_total").alias("ca_total"))
        .withColumns(first_row_flags)
        .join(buyers, "id_client")
        .groupBy(*CELL_DIMENSIONS)
        .agg(*sum_exprs, *(count_if(flag).alias(flag) for flag in first_row_flags))
        .cube(*CELL_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("niveau"),
            *sum_exprs,
            array(*map(F.sum, first_row_flags)).alias("buyer_counts"),
        )
    )
    return cube.select(
        "niveau",
        *CELL_DIMENSIONS,
        "nb_ventes",
        "ca_total",
        expr("buyer_counts[niveau div 4] AS nb_clients"),
        mean_amount("ca_total", "nb_ventes").alias("panier_moyen"),
    )


def run_dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard KPI cards and charts for each saved selection."""
    tables = open_tables(spark, data_dir)
    return dashboard_snapshot(tables, tables["dashboard_filters"])


def run_sales_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish revenue and distinct buyer counts for every combination of dashboard filters."""
    warehouse = open_warehouse(spark, data_dir, output)
    warehouse.publish(replace={"sales_cube": sales_cube(warehouse)})
    return warehouse["sales_cube"]
